"""Token files and packed sequences against the tokenizer itself."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.llm.encoding import TextEncoder, by_bytes
from cohortflow.llm.jobs import END_ID, vocabulary
from cohortflow.llm.packing import balance, fill_windows, pack_documents
from cohortflow.llm.token_files import pack, read_token_files, unpack, write_token_files

WORDS = vocabulary("word_bpe_49k.json")


def _expected(text) -> list[int]:
    return TextEncoder(WORDS).tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]


def _read(binary) -> list[int]:
    return np.frombuffer(bytes(binary), "<u4").tolist()


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_whole_texts(file):
    rng = random.Random(3)
    texts = ["".join(rng.choice("aZé.,'!* \n\t1sß#Σ́ dtre") for _ in range(50)) for _ in range(500)]
    texts += [None, "", "it's x<|endoftext|>y", "İstanbul ΣΑΣ ﬁ", "日本語 テスト。a中b", "a\x85b c​d"]
    encoder = TextEncoder(vocabulary(file), max_words=300)
    ids, lengths = encoder.encode(pa.array(texts))
    ends = np.cumsum(lengths)
    for text, end, n in zip(texts, ends, lengths, strict=True):
        assert ids[end - n : end].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_slices_cover_all_texts():
    texts = pa.array(["a" * 10, None, "b" * 50, "", "c" * 3])
    parts = list(by_bytes(texts, 12))
    assert pa.concat_arrays(parts).equals(texts) and len(parts) == 3


@settings(max_examples=50, deadline=None)
@given(st.integers(1, 24).flatmap(lambda bits: st.tuples(st.just(bits), st.lists(st.integers(0, (1 << bits) - 1), max_size=50))), st.data())
def test_packed_ids_unpack_from_any_place(case, data):
    bits, ids = case
    packed = pack(np.array(ids, np.uint32), bits)
    assert len(packed) == -(-len(ids) // 8) * bits
    start = data.draw(st.integers(0, len(ids)))
    assert unpack(packed, bits, len(ids) - start, start).tolist() == ids[start:]


def test_token_files_round_trip(spark, scratch_dir, odd_documents):
    write_token_files(odd_documents, f"{scratch_dir}/tokens", WORDS, END_ID, block_tokens=1_000)
    rows = sorted(read_token_files(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in odd_documents.collect()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    wanted = sorted((repr(r.doc_id), _expected(r.text)) for r in odd_documents.collect())
    assert sorted((repr(r.doc_id), _read(r.ids)) for r in rows) == wanted


def test_token_files_of_nothing(spark, scratch_dir, no_documents):
    write_token_files(no_documents, f"{scratch_dir}/none", WORDS, END_ID)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_balance_and_capacity():
    sizes = np.random.default_rng(0).integers(1, 512, 900)
    totals = np.bincount(balance(sizes, 50), sizes, 50)
    assert totals.sum() == sizes.sum() and totals.max() - totals.min() < 30
    window = fill_windows(np.array([3, 3, 3]), 5)
    assert len(set(window)) == 3


def test_sequences_hold_every_token_once(odd_documents):
    pieces = pack_documents(odd_documents, WORDS, END_ID, capacity=256, piece_tokens=64, group_pieces=100).collect()
    sequences, documents = {}, {}
    for p in pieces:
        assert len(_read(p.ids)) == p.length
        sequences.setdefault(p.sequence_id, []).append(p)
        documents.setdefault((p.doc_id, p.doc_tokens), []).append(p)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) <= 256
    assert sum(p.length for p in pieces) / len(sequences) > 0.97 * 256
    for row in odd_documents.where("doc_id IN (5, 6, 9)").collect():
        ids = _expected(row.text)
        own = sorted(documents[row.doc_id, len(ids)], key=lambda p: p.start)
        assert [i for p in own for i in _read(p.ids)] == ids


def test_packing_nothing(no_documents):
    assert pack_documents(no_documents, WORDS, END_ID).count() == 0
