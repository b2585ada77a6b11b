"""The five inputs of a run, read together."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources import files

# Names of the raw and assumption tables, as files in an input folder.
INPUT_NAMES = (
    "google_ads_daily",
    "meta_ads_daily",
    "finance_drivers",
    "retention_curve",
    "arpu_curve",
)

_READERS = {
    "google_ads_daily": files.read_google_ads,
    "meta_ads_daily": files.read_meta_ads,
    "finance_drivers": files.read_finance_drivers,
    "retention_curve": files.read_retention_curve,
    "arpu_curve": files.read_arpu_curve,
}

Source = DataFrame | Callable[[], DataFrame]


class AdInputs:
    """Both ad feeds and the three hand-kept assumption tables.

    Each input is a DataFrame or a function that reads it; a reader runs on
    first use only, so a job touching two of the five tables reads (and
    checks the schema of) just those two.
    """

    def __init__(
        self, google: Source, meta: Source, finance: Source, retention: Source, arpu: Source
    ) -> None:
        self._sources = dict(zip(INPUT_NAMES, (google, meta, finance, retention, arpu)))
        self._frames: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            source = self._sources[name]
            self._frames[name] = source if isinstance(source, DataFrame) else source()
        return self._frames[name]

    @property
    def google(self) -> DataFrame:
        return self._get("google_ads_daily")

    @property
    def meta(self) -> DataFrame:
        return self._get("meta_ads_daily")

    @property
    def finance(self) -> DataFrame:
        return self._get("finance_drivers")

    @property
    def retention(self) -> DataFrame:
        return self._get("retention_curve")

    @property
    def arpu(self) -> DataFrame:
        return self._get("arpu_curve")

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "AdInputs":
        """``<folder>/<name>.parquet`` for each input, read under its declared schema."""

        def reader(name: str) -> Callable[[], DataFrame]:
            return lambda: _READERS[name](spark, os.path.join(folder, f"{name}.parquet"))

        return cls(*[reader(name) for name in INPUT_NAMES])

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: dict[str, str]) -> "AdInputs":
        """Catalog tables, ``tables`` mapping each input name to a table name."""
        return cls(*[(lambda t=tables[name]: spark.table(t)) for name in INPUT_NAMES])

    @classmethod
    def from_mapping(cls, frames: dict[str, DataFrame]) -> "AdInputs":
        return cls(*[frames[name] for name in INPUT_NAMES])

    def as_mapping(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in INPUT_NAMES}
