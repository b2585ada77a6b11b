"""What the corpus operators share: cut lineage, measured broadcasts, and the rows models learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.session import shared_folder


def cut(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared folder, so later steps survive lost executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def sized(df: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """``df`` marked for broadcast if a count finds at most ``most_rows``; else the planner is free to shuffle.

    For narrow rows only: keys, numbers and short strings.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def learnable(doc_id: str) -> Column:
    """Rows that models may learn from: three quarters, told by the id's checksum. Null ids are never learned from."""
    return F.col(doc_id).isNotNull() & ~held_out(doc_id)


def held_out(doc_id: str) -> Column:
    """Rows kept for measuring a model, told by the id's checksum; false where the id is null."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
