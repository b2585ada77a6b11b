"""Near duplicates, repeated lines and benchmark passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cohortflow.llm import line_dedup
from cohortflow.llm.components import components
from cohortflow.llm.decontamination import drop_contaminated, find_passages
from cohortflow.llm.line_dedup import drop_repeated_lines, find_repeated_lines
from cohortflow.llm.near_duplicates import drop_near_duplicates, linked_fingerprints, near_duplicates, simhash
from tests.llm.conftest import documents, sentence


def _roots(links):
    root = {x: x for link in links for x in link}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 60)], None])
def test_components(spark, links):
    rng = random.Random(1)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] if links is None else links
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {x: r for x, r in _roots(links).items() if any({a, b} - {x} and x in (a, b) for a, b in links)}
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("max_bits", [1, 3, 4])
def test_linked_fingerprints_miss_none(spark, max_bits):
    rng = random.Random(max_bits)
    marks = {rng.getrandbits(64) - (1 << 63) for _ in range(20)}
    for mark in list(marks):
        for _ in range(6):
            flips = sum(1 << b for b in rng.sample(range(63), rng.randint(1, 5)))
            marks.add(mark ^ flips)
    found = linked_fingerprints(spark.createDataFrame([(m,) for m in marks], "mark long"), max_bits).distinct()
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert {tuple(r) for r in found.collect()} == {(a, b) for a in marks for b in marks if a < b and apart(a, b) <= max_bits}


def test_fingerprint_index_is_never_broadcast(spark):
    links = linked_fingerprints(spark.range(1000).selectExpr("xxhash64(id) AS mark"), 3)
    links.collect()
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_by_its_definition():
    from xxhash import xxh64_intdigest

    runs = ["a b c", "b c a", "c a b", "a b c"]
    votes = Counter(bit for run in runs for bit in range(64) if xxh64_intdigest(run, 42) >> bit & 1)
    expected = sum(1 << bit for bit, n in votes.items() if n > 2)
    assert simhash("A  b\tc\na B c", 3) & (1 << 64) - 1 == expected
    assert simhash(None, 3) == simhash(" \n", 3) == 0 and simhash("a b", 3) == simhash("A B", 3)


def test_near_duplicates_of_odd_documents(odd_documents, no_documents):
    groups = {}
    for row in near_duplicates(odd_documents).collect():
        groups.setdefault(row.component_id, set()).add(row.doc_id)
    assert groups[1] == {1, 2, 3} and groups[6] == {6, 7} and {None, 8} <= groups[8]
    left = drop_near_duplicates(odd_documents)
    assert left.columns == odd_documents.columns
    assert {r.doc_id for r in left.select("doc_id").collect()} >= {None, 1, 4, 5, 6, 8, 10, 11}
    assert left.where("doc_id IN (2, 3, 7)").count() == 0
    assert near_duplicates(no_documents).count() == drop_near_duplicates(no_documents).count() == 0


def _similarity(a, b):
    shingles = [Counter(zip(*(x[i:] for i in range(5)), strict=False)) for x in (a, b)]
    shared = sum((shingles[0] & shingles[1]).values())
    return shared / (sum(shingles[0].values()) + sum(shingles[1].values()) - shared)


def test_passages_against_all_windows(spark):
    rng = random.Random(5)
    items = {i: sentence(100 + i, 80 + 5 * i).split() for i in range(8)}
    items[8], items[9] = ["the"] * 20, ["too", "short"]
    rows = []
    for doc in range(40):
        passage = list(items[doc % 10])
        for _ in range(doc // 10):  # ever more edits: words changed, added or left out
            at = rng.randrange(len(passage))
            passage[at : at + 1] = rng.choice([["new"], ["new", passage[at]], []])
            passage = passage or ["none"]
        rows.append((doc, f"{sentence(doc, 40)}. {' '.join(passage).upper()}, {sentence(900 + doc, 40)}", "en"))
    for doc, share in enumerate((0.75, 0.8, 0.82, 0.85, 0.88, 0.95), 40):  # texts that end inside an item
        part = " ".join(items[7][: int(len(items[7]) * share)])
        rows += [(doc, part, "en"), (doc + 10, f"{sentence(doc, 40)} {part}", "en")]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in items.items()] + [(10, None)], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r for r in find_passages(documents(spark, rows), benchmark).collect()}
    expected = {}
    for doc, text, _ in rows:
        words = re.findall(r"[a-z]+", text.lower())
        for item, own in items.items():
            best = max(_similarity(words[s : s + len(own)], own) if len(own) > 4 else 0 for s in range(len(words)))
            if best >= 0.8:
                expected[doc, item] = best
    assert found.keys() == expected.keys() and len(found) > 15
    for key, row in found.items():
        assert row.similarity == pytest.approx(expected[key])


def test_passages_in_odd_documents(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, sentence(1)), (2, ""), (3, None), (None, sentence(1))], "item_id int, text string")
    found = find_passages(odd_documents, items).where("item_id = 1").collect()
    assert sorted(str(r.doc_id) for r in found) == ["6", "7", "8", "9", "None"]  # the long text has the passage too
    left = drop_contaminated(odd_documents, items)
    assert left.columns == odd_documents.columns and left.where("doc_id IN (6, 7, 8, 9)").count() == 0
    assert left.where("doc_id IN (1, 2, 3, 4, 5, 10, 11)").count() == 8
    assert find_passages(no_documents, items).count() == 0
    assert find_passages(odd_documents, items.where("false")).count() == 0


def test_repeated_lines(spark):
    line, other = sentence(1, 40), sentence(2, 40)
    near = line.replace(line.split()[20], "changed")
    rows = [
        (1, f"{line}\nshort one\n{other}", "en"), (2, f"short one\n{line.upper()}!\nown words of this very document", "en"),
        (3, f"{sentence(3, 40)}\n{other}\n{other}\n--\n--", "en"), (4, near, "en"), (5, None, "en"),
    ]
    docs = documents(spark, rows)
    found = {(r.doc_id, r.line, r.kept_id, r.kept_line) for r in find_repeated_lines(docs).collect()}
    assert found == {(2, 0, 1, 1), (2, 1, 1, 0), (3, 1, 1, 2), (3, 2, 1, 2), (4, 0, 1, 0)}
    left = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert left[1] == rows[0][1] and left[2] == "own words of this very document"
    assert left[3] == f"{sentence(3, 40)}\n--\n--" and left[4] == "" and left[5] is None


def test_lines_that_differ_in_a_word_are_found(spark):
    lines = [sentence(i, 400) for i in range(30)]
    rows = [(i, x, "en") for i, x in enumerate(lines)] + [(100 + i, x + " end", "en") for i, x in enumerate(lines)]
    found = find_repeated_lines(documents(spark, rows)).collect()
    assert all(r.doc_id == r.kept_id + 100 for r in found) and len(found) == 30


def test_near_lines_of_all_lengths_are_found(spark):
    rng, rows, pairs = random.Random(4), [], set()
    for n in (5, 7, 10, 15, 17, 20, 30, 60, 100):
        for edits in {1, n // 10, n // 5} - {0}:
            for _ in range(10):
                line = [f"w{rng.randrange(5000)}" for _ in range(n)]
                near = list(line)
                for at in rng.sample(range(n), edits):
                    near[at] = f"x{rng.randrange(10**6)}"
                pairs.add((len(rows), len(rows) + 1))
                rows += [(len(rows), " ".join(line), "en"), (len(rows) + 1, " ".join(near), "en")]
    found = {(r.kept_id, r.doc_id) for r in find_repeated_lines(documents(spark, rows)).collect()}
    assert found <= pairs and len(found) >= 0.98 * len(pairs)


def test_passages_shared_by_variants_of_a_line(spark):
    # The variants of one template are one group, however they differ from its smallest line.
    line = sentence(1, 40).split()
    rows = [(i, " ".join([*line[:i], f"variant{i}", *line[i + 1 :]]), "en") for i in range(40)]
    rows += [(100 + i, f"{sentence(50 + i, 60)} {' '.join(line[:20])}", "en") for i in range(20)]
    found = {(r.doc_id, r.kept_id) for r in find_repeated_lines(documents(spark, rows)).collect()}
    assert found == {(i, 0) for i in range(1, 40)}


def test_variants_far_from_each_other_give_few_links(spark, monkeypatch):
    # All stem from one line, but two of them are often only just similar, or not at all.
    rng, line, given = random.Random(6), sentence(1, 40).split(), []
    rows = []
    for i in range(300):
        variant = list(line)
        for at in rng.sample(range(40), 5):
            variant[at] = f"variant{rng.randrange(10**6)}"
        rows.append((i, " ".join(variant), "en"))
    monkeypatch.setattr(line_dedup, "components", lambda links: given.append(links.count()) or components(links))
    found = {(r.doc_id, r.kept_id) for r in find_repeated_lines(documents(spark, rows)).collect()}
    assert found == {(i, 0) for i in range(1, 300)}
    assert given[-1] < 20 * 300, given


def test_lines_that_only_share_a_passage_are_not_fetched(spark, monkeypatch):
    # Their traits tell them apart, so their words are never moved, however many lines share the passage.
    passage, fetched, only = sentence(1, 12), [], line_dedup._only
    rows = [(i, f"{sentence(100 + i, 20)} {passage} {sentence(500 + i, 20)}", "en") for i in range(100)]
    monkeypatch.setattr(line_dedup, "_only", lambda lines, wanted: fetched.append(wanted.count()) or only(lines, wanted))
    assert find_repeated_lines(documents(spark, rows)).count() == 0
    assert fetched and sum(fetched) == 0
    rows.append((100, rows[7][1] + " end", "en"))
    assert [(r.doc_id, r.kept_id) for r in find_repeated_lines(documents(spark, rows)).collect()] == [(100, 7)]
    assert 2 <= sum(fetched) <= 6


def test_keys_that_different_lines_share(spark):
    rows = [(i, [i // 2, 1000 + i, 5000]) for i in range(1000)] + [(1, [0])]
    found = line_dedup._shared_keys(spark.createDataFrame(rows, "digest long, keys array<long>"))
    expected = {(i // 2, i, i // 2 * 2) for i in range(1000)} | {(5000, i, 0) for i in range(1000)}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_lines_of_odd_documents(odd_documents, no_documents):
    left = drop_repeated_lines(odd_documents)
    assert left.columns == odd_documents.columns and left.count() == odd_documents.count()
    texts = {}
    for row in left.collect():
        texts.setdefault(row.doc_id, []).append(row.text)
    assert texts[1] == [None] and texts[5] == ["word"] and texts[7] == ["", ""] and sorted(texts[11]) == ["a b c d", "e f g h"]
    assert drop_repeated_lines(no_documents).count() == 0
