"""Conversations rebuilt from messages that quote one another, for chat training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.shared import cut
from cohortflow.llm.text_sql import words
from cohortflow.session import stored

_MARKS = r"^\s*((?:>\s?)*)"


def link_quotes(
    messages: DataFrame, id_col: str = "message_id", text_col: str = "text", sent_col: str = "sent", min_words: int = 1
) -> DataFrame:
    """``id`` and ``parent`` of each message that quotes an earlier one.

    A line's quote level is the number of ``>`` marks before it. All that a
    message quotes at one level is a passage, looked up among the messages
    that say just this themselves; so is each of its lines. Both need at
    least ``min_words`` words and are compared by them, in lower case. Where
    several messages say the same, the latest before the reply counts. So
    replies in a copied conversation stay in their copy, unless the copies run
    at the same time: then nothing tells which of two equal messages is meant.

    The parent is found at the lowest quote level that has any evidence, so a
    reply to a missing message joins the next one up. There, a whole passage
    goes before single lines, and of those, a line is weaker evidence the
    fewer words it has and the more messages say it. Of messages sent at one
    time, that with the greatest id is the latest. Very long texts are parsed
    whole; rows that repeat an id count as one message with several texts.
    """
    lines = messages.select(F.col(id_col).alias("id"), F.col(sent_col).alias("sent"), F.split(text_col, "\n").alias("lines"))
    lines = lines.where("id IS NOT NULL AND sent IS NOT NULL")
    said = lambda line: words(F.regexp_replace(line, _MARKS, ""))
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"\s", ""))
    parsed = F.transform("lines", lambda line: F.struct(level(line).alias("level"), said(line).alias("words")))
    lines = stored(lines.select("id", "sent", parsed.alias("lines")), "message-lines")

    passages = lines.withColumn("level", F.explode(F.array_distinct("lines.level")))
    own = F.filter("lines", lambda line: line["level"] == F.col("level"))
    passages = passages.select("id", "sent", "level", F.lit(True).alias("whole"), F.flatten(own["words"]).alias("words"))
    single = lines.select("id", "sent", F.explode("lines").alias("line")).select("id", "sent", "line.level", F.lit(False).alias("whole"), "line.words")
    parts = passages.union(single).where(F.size("words") >= min_words)
    parts = parts.select("id", "sent", "level", "whole", F.size("words").alias("n"), F.md5(F.array_join("words", " ")).alias("digest"))
    parts = stored(parts, "message-parts")

    speakers = parts.where("level = 0").groupBy("whole", "digest").agg(F.count(F.lit(1)).alias("speakers"))
    quotes = _latest_speakers(parts).join(speakers, ["whole", "digest"])
    evidence = quotes.groupBy("id", "level", "whole", "source").agg(F.sum(F.col("n") / F.col("speakers")).alias("weight"))
    order = F.struct("level", (~F.col("whole")).alias("part"), (-F.col("weight")).alias("weight"), F.col("source.id").alias("parent"))
    return evidence.groupBy("id").agg(F.min(order).alias("best")).select("id", F.col("best.parent").alias("parent"))


def _latest_speakers(parts: DataFrame) -> DataFrame:
    """The quotes among ``parts`` with their ``source``: who last said the same before, as ``sent`` and ``id``.

    Time is cut at the dates of some 250 messages. A quote's source is the
    latest in its own span or else in an earlier one, so what very many
    messages say is looked up in as many tasks as there are spans.
    """
    some = parts.groupBy(F.pmod(F.xxhash64("id"), F.lit(250))).agg(F.min_by("sent", F.xxhash64("id", "sent")).alias("sent"))
    bounds = some.agg(F.collect_set("sent").alias("bounds"))
    spans = parts.crossJoin(F.broadcast(bounds)).withColumn("span", F.size(F.filter("bounds", lambda bound: bound < F.col("sent"))))
    source = F.when(F.col("level") == 0, F.struct("sent", "id"))
    spans = stored(spans.drop("bounds").withColumn("said", source), "message-spans")

    same = ["whole", "digest"]
    before = Window.partitionBy(*same).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    earlier = spans.groupBy(*same, "span").agg(F.max("said").alias("last")).select(*same, "span", F.max("last").over(before).alias("earlier"))
    # Of what was sent at one time, quotes come first: they answer none of it.
    so_far = Window.partitionBy(*same, "span").orderBy("sent", F.col("level") == 0).rowsBetween(Window.unboundedPreceding, 0)
    quotes = spans.withColumn("within", F.max("said").over(so_far)).where("level > 0").join(earlier, [*same, "span"])
    return quotes.withColumn("source", F.coalesce("within", "earlier")).where("source IS NOT NULL AND source.id != id")


def trace_roots(links: DataFrame) -> DataFrame:
    """``id``, ``parent``, ``root`` and ``depth`` for each link of a forest.

    Every turn doubles the steps taken, and only ids that have not arrived at
    a root take part in it, so short threads don't wait for the longest one.
    """
    columns = ["id", "parent", "root", "depth"]
    moving = cut(links.select("id", "parent", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth")))
    arrived = moving.limit(0)
    while moving.limit(1).count():
        jumps = arrived.union(moving).select(F.col("id").alias("at"), F.col("root").alias("next"), F.col("depth").alias("steps"))
        stepped = cut(
            moving.join(jumps, F.col("root") == F.col("at"), "left").select(
                "id", "parent", F.coalesce("next", "root").alias("root"),
                (F.col("depth") + F.coalesce("steps", F.lit(0))).alias("depth"), F.col("at").isNotNull().alias("moved"),
            )
        )
        arrived = arrived.union(stepped.where("NOT moved").select(columns))
        moving = stepped.where("moved").select(columns)
    return arrived


def build_conversations(
    messages: DataFrame, id_col: str = "message_id", text_col: str = "text", sent_col: str = "sent", role_col: str = "role"
) -> DataFrame:
    """Every message without its quotes, in its conversation.

    Returns ``conversation_id`` (the first message's id), ``depth`` (replies
    between the two), ``sent``, ``message_id``, ``parent_id``, ``role`` and
    ``text``. Sorted by conversation and ``sent``, a reply follows what it
    answers. A message that quotes none found here begins a conversation; so
    does one without id, whose conversation is null. A null text stays null.
    Ids must be unique: a repeated one gives a row each time.
    """
    paths = trace_roots(link_quotes(messages, id_col, text_col, sent_col)).withColumnRenamed("id", "linked")
    own = F.filter(F.split(text_col, "\n"), lambda line: ~line.rlike(r"^\s*>"))
    plain = messages.select(
        F.col(id_col).alias("message_id"), F.col(sent_col).alias("sent"), F.col(role_col).alias("role"),
        F.trim(F.array_join(own, "\n")).alias("text"),
    )
    return plain.join(paths, F.col("message_id") == F.col("linked"), "left").select(
        F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "sent", "message_id", F.col("parent").alias("parent_id"), "role", "text",
    )
