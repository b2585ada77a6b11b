"""The source audit against plain Python over the same documents."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from cohortflow.llm import jobs
from cohortflow.llm.source_divergence import audit_sources
from tests.llm.conftest import documents, sentence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {i: i + 32 for i in range(65, 91)}


def _audited(rows, least_docs=3, top_terms=200):
    """(text, lang, source) rows audited by definition."""
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        text, lang, source = (value or "" for value in row)
        found = Counter(TERM.findall(text.translate(SMALL)))
        counts[lang, source] += found
        in_docs[lang] += Counter(found.keys())
    result = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in in_docs[lang].items() if n >= least_docs]
        own = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        share, everywhere = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        far = lambda p, q: (p - q) ** 2 // q
        for s, p in share.items():
            pairs = [(-sum(far(p[t], share[o][t]) for t in kept), o) for o in own if o != s]
            terms = [(-far(p[t], everywhere[t]), t) for t in kept if own[s][t] and p[t] > everywhere[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top_terms)):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))[:most]
                result += [(lang, s, part, item, -value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(result)


def _found(df):
    return sorted(tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_audit_of_whole_tables(spark, test_data_dir, folder):
    path = os.path.join(test_data_dir, folder)
    rows = jobs.table(spark, path, "documents").select("text", "lang", "source").collect()
    assert _found(jobs.audit_sources(spark, path)) == _audited(rows)


def test_audit_of_odd_terms(spark):
    # Terms of every length around the word size, glued to one another and to other scripts.
    long = [sentence(i, 40).replace(" ", "") for i in range(3)]
    texts = [
        " ".join(w[:n] for w in long for n in range(1, 36)), "É é A a ÀB àb Straße\x00STRASSE [a] {b} `c @d a1b2", "語" * 9 + " 語語", long[0].upper(),
        "x" * 70_000 + "y", "x" * 70_000, None, "", "a", "end", "ab\x7fab_ab", "I İ ı i",
    ]
    rows = [(t, lang, source) for i, t in enumerate(texts * 3) for lang, source in [("en" if i % 2 else None, f"s{i % 3}" if i % 5 else None)]]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, source string, n int, term string")
    for least in (1, 3, 100):
        assert _found(audit_sources(docs, least_docs=least, top_terms=20)) == _audited(rows, least, 20)


def test_audit_of_odd_tables(spark, odd_documents, no_documents):
    assert _found(audit_sources(no_documents)) == []
    rows = odd_documents.select("text", "lang", "source").collect()
    assert _found(audit_sources(odd_documents)) == _audited(rows)
    assert _found(audit_sources(documents(spark, [(1, None, None)]))) == []
