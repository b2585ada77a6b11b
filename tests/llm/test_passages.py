"""Repeated passages against plain Python over the same texts, and the order of sorted suffixes."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from cohortflow.llm import jobs, passage_index, repeated_passages
from cohortflow.llm.repeated_passages import cut_repeats
from cohortflow.llm.suffix_sort import sort_suffixes
from tests.llm.conftest import documents, sentence


def _cut(texts, length):
    """For each text the removed spans and the bytes left, by definition."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1))
    result = []
    for t in texts:
        spans = []
        for i in range(len(t) - length + 1):
            if seen[hash(t[i : i + length])] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + length
                else:
                    spans.append([i, i + length])
        left = b"".join(t[a:b] for a, b in zip([0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(t)], strict=True))
        result.append((tuple(map(tuple, spans)), left))
    return result


def _found(df):
    return Counter((r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in df.collect())


def _expected(rows, length):
    return Counter((row[0], *cut) for row, cut in zip(rows, _cut([r[1] for r in rows], length), strict=True))


def _texts_with_shared_parts(seed, n=150, letters="ab "):
    """Made-up texts pieced together from a few passages, cut anywhere, with words of their own between them."""
    rng = random.Random(seed)
    passages = ["".join(rng.choice(letters + "cdé") for _ in range(rng.randint(10, 90))) for _ in range(12)]
    passages += ["a" * 70, "ab" * 40]
    rows = []
    for i in range(n):
        parts = []
        for _ in range(rng.randint(0, 6)):
            passage, a = rng.choice(passages), rng.randint(0, 30)
            parts += [passage[a : a + rng.randint(5, 90)], "".join(rng.choice("uvwxyz") for _ in range(rng.randint(0, 12)))]
        rows.append((i, "".join(parts), "en"))
    return rows + [(n + i, *rows[i % 5][1:]) for i in range(10)]


@pytest.mark.parametrize("length", [20, 33, 64])
@pytest.mark.parametrize("most_alike", [2, 5000])
def test_cut_by_definition(spark, monkeypatch, length, most_alike):
    # With few runs allowed to a core, the others are settled by digests.
    monkeypatch.setattr(repeated_passages, "_MOST_ALIKE", most_alike)
    monkeypatch.setattr(repeated_passages, "_TASK_RUNS", 50)
    rows = _texts_with_shared_parts(length)
    expected = _expected(rows, length)
    assert any(spans for _, spans, _ in expected)
    assert _found(cut_repeats(documents(spark, rows), length)) == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_cut_of_whole_tables(spark, test_data_dir, folder):
    path = os.path.join(test_data_dir, folder)
    rows = jobs.table(spark, path, "documents").select("doc_id", "text").collect()
    expected = Counter(
        (i, len((text or "").encode()), len((text or "").encode()) - len(left), len(spans), hashlib.sha256(left).hexdigest())
        for (i, text), (spans, left) in zip(rows, _cut([r.text for r in rows], 400), strict=True)
    )
    assert Counter(map(tuple, jobs.cut_repeated_passages(spark, path).collect())) == expected


def test_cut_of_odd_texts(spark, odd_documents, no_documents):
    for length in (4, 30, 400):
        rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
        assert _found(cut_repeats(odd_documents, length)) == _expected(rows, length)
    assert cut_repeats(no_documents).count() == 0


def test_index_of_a_text_in_parts(monkeypatch):
    # A text longer than what is hashed at once gives runs that together still hold every window once.
    monkeypatch.setattr(passage_index, "_AT_ONCE", 100)
    text = np.frombuffer(sentence(1, 300).encode(), np.uint8)
    bounds = np.array([0, 10, 10, 700, len(text)])
    runs = passage_index.PassageIndex(40).runs(text, bounds)
    windows = [at + i for at, n in zip(runs["at"], runs["windows"], strict=True) for i in range(n)]
    assert sorted(windows) == [*range(10, 661), *range(700, len(text) - 39)]


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_suffixes_are_sorted(letters):
    rng = np.random.default_rng(letters)
    for length in (1, 8, 24, 25, 60):
        text = np.tile(rng.integers(97, 97 + letters, 150).astype(np.uint8), 3)
        starts = rng.permutation(len(text) - length + 1)
        order, equal = sort_suffixes(text, starts, length)
        found = [text.tobytes()[starts[i] : starts[i] + length] for i in order]
        assert found == sorted(found)
        assert list(equal) == [False, *(a == b for a, b in zip(found, found[1:], strict=False))]
