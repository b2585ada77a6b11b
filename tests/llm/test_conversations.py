"""Conversations rebuilt from quotes, and the whole pipeline. The messages are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortflow.llm import near_duplicates
from cohortflow.llm.components import components
from cohortflow.llm.quote_linking import build_conversations
from cohortflow.session import shared_folder
from tests.llm.conftest import documents, sentence

TYPES = "message_id long, sent long, role string, text string"


def test_replies_join_what_they_quote(spark):
    rows = [
        (1, 1, "user", "where does the ferry leave from\nthanks a lot"),
        (2, 2, "assistant", "> Where does the ferry leave from\nfrom the old harbour at noon"),
        (3, 3, "user", ">> where does the ferry leave from\n> From the old harbour, at noon!\nand is it on time"),
        (4, 4, "assistant", "> a message that was lost\n> > from the old harbour at noon\nmostly it is on time"),
        (5, 5, "user", "a new question of mine\nthanks a lot"), (6, 6, "user", None), (None, 7, "user", "no id here at all"),
        (8, None, "user", "> from the old harbour at noon\nnot dated at all"),
    ]
    found = {r.message_id: r for r in build_conversations(spark.createDataFrame(rows, TYPES)).collect()}
    assert {i: (r.conversation_id, r.parent_id, r.depth) for i, r in found.items()} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 2, 2), 5: (5, None, 0), 6: (6, None, 0), None: (None, None, 0), 8: (8, None, 0),
    }
    assert found[3].text == "and is it on time" and found[6].text is None


def test_short_quotes_are_links(spark):
    texts = [
        "good morning", "> good morning\nwhat colour is the boat", "> > good morning\n> what colour is the boat\ndark blue",
        "> dark blue\nI like that", "> I like that\nso do I",
    ]
    rows = [(i, i, "user", text) for i, text in enumerate(texts)]
    found = {r.message_id: r.parent_id for r in build_conversations(spark.createDataFrame(rows, TYPES)).collect()}
    assert found == {0: None, 1: 0, 2: 1, 3: 2, 4: 3}


def test_equal_dates_repeated_ids_and_long_texts(spark):
    long = "\n".join(sentence(i, 12) for i in range(3000))
    quoted = "\n".join("> " + line for line in long.split("\n"))
    rows = [
        (1, 5, "user", "shall we meet"), (2, 5, "user", "> shall we meet\nyes at once"), (3, 6, "user", "> shall we meet\nno thanks"),
        (4, 7, "user", long), (5, 8, "user", quoted + "\nI read all of it"), (6, 9, "user", "twice"), (6, 9, "user", "twice"),
    ]
    found = sorted((r.message_id, r.parent_id) for r in build_conversations(spark.createDataFrame(rows, TYPES)).fillna(0).collect())
    # What was sent at the same time answers nothing.
    assert found == [(1, 0), (2, 0), (3, 1), (4, 0), (5, 4), (6, 0), (6, 0)]


def test_copied_conversations_stay_apart(spark):
    texts = [
        "where does the ferry leave from\nthanks a lot", "> where does the ferry leave from\n> thanks a lot\nthanks a lot for asking",
        "> > where does the ferry leave from\n> > thanks a lot\n> thanks a lot for asking\nand when is it",
    ]
    rows = [(10 * copy + i, 10 * copy + i, "user", text) for copy in range(1, 30) for i, text in enumerate(texts)]
    found = build_conversations(spark.createDataFrame(rows, TYPES)).collect()
    assert {(r.message_id, r.conversation_id, r.depth) for r in found} == {(i, i - i % 10, i % 10) for i, *_ in rows}


def test_long_threads_and_no_messages(spark):
    rows = [(i, i, "user", (f"> remark number {i - 1} of the thread\n" if i else "") + f"remark number {i} of the thread") for i in range(40)]
    found = build_conversations(spark.createDataFrame(rows, TYPES)).collect()
    assert {(r.message_id, r.conversation_id, r.depth) for r in found} == {(i, 0, i) for i in range(40)}
    assert build_conversations(spark.createDataFrame([], TYPES)).count() == 0


def test_pipeline_leaves_only_its_result(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.001")
    shared = shared_folder(spark).removeprefix("file:")
    before = set(os.listdir(shared))
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.count() > 0 and pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
    left = [name for name in set(os.listdir(shared)) - before if os.path.isdir(os.path.join(shared, name, "")) and "-" in name[:20]]
    assert [name.split("-")[0] for name in left if not name[8:9] == "-"] == ["packing"]


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_on_odd_and_empty_tables(spark, test_data_dir, scratch_dir, odd_documents, empty):
    docs = documents(spark, []) if empty else odd_documents
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    items = spark.read.parquet(os.path.join(test_data_dir, "odd", "benchmark.parquet"))
    (items.limit(0) if empty else items).write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    found = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    # Texts without a letter go, and one document of each group of near duplicates stays.
    assert found <= {None, 5, 6, 7, 8, 9, 10, 11} and bool(found) != empty


def test_stages_keep_the_columns_of_their_input(spark, test_data_dir, odd_documents):
    folder = os.path.join(test_data_dir, "sf0.001")
    for docs in (odd_documents, documents(spark, [])):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns, name


def test_near_duplicates_stage_never_broadcasts_its_index(spark, monkeypatch):
    plans = []

    def watched(links):
        links.collect()
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return components(links)

    monkeypatch.setattr(near_duplicates, "components", watched)
    docs = documents(spark, [(i, sentence(i // 2), "en") for i in range(20)])
    left = dict(corpus_pipeline.STAGES)["near duplicates"](spark, docs, "")
    assert {r.doc_id for r in left.collect()} == set(range(0, 20, 2))
    assert len(plans) == 1 and "Broadcast" not in plans[0]
