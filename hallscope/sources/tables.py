"""Input tables for jobs, backed by DataFrames or by Parquet in one or more folders."""

from __future__ import annotations

from functools import reduce
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, sort_array

from hallscope.functions import ColumnOrName
from hallscope.functions.dates import Period, month_start
from hallscope.functions.text import contains_fragment
from hallscope.schemas import SCHEMAS
from hallscope.storage import (
    exists,
    qualify_path,
    materialize,
    materialize_with_aggregates,
)

MONTH_PARTITION = "play_month"


def collect_distinct_dates(date_col: ColumnOrName = "play_date") -> Column:
    """Aggregate the distinct dates into a sorted string array. Its size is bounded by the date range."""
    return sort_array(collect_set(date_col)).cast("array<string>")


def _is_in_dates(column: str, dates: list[str]) -> Column:
    return (
        expr(f"{column} IN ({', '.join(f'DATE {date!r}' for date in dates)})")
        if dates
        else lit(False)
    )


def _prune_month_partitions(
    parts: list[DataFrame], predicate: Column
) -> list[DataFrame]:
    return [
        part.filter(predicate) if MONTH_PARTITION in part.columns else part
        for part in parts
    ]


class Tables:
    """A catalog of named tables, each located at ``<folder>/<name>.parquet``.

    A table present in several folders is the union of its parts, which lets a store extend a
    snapshot without copying it. A DataFrame passed as a keyword argument overrides the stored table.
    """

    def __init__(
        self, spark: SparkSession, *layers: TableSource, **overrides: DataFrame
    ):
        if unknown := overrides.keys() - SCHEMAS.keys():
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self.spark = spark
        self.folders: list[str] = []
        self.frames: dict[str, DataFrame] = {}
        self.only_hall: int | None = None
        for layer in layers:
            if isinstance(layer, Tables):
                self.folders += layer.folders
                self.frames |= layer.frames
                self.only_hall = layer.only_hall
            else:
                self.folders.append(qualify_path(spark, str(layer)))
        self.folders = list(dict.fromkeys(self.folders))
        self.frames |= overrides

    def __getitem__(self, name: str) -> DataFrame:
        return self._union(name, self.parts(name))

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with some tables overridden, for example by a filtered ``halls``."""
        return Tables(self.spark, self, **overrides)

    def of_hall(self, fragment: str) -> Tables:
        """Return a copy filtered to the hall with the lowest ID whose name contains ``fragment``."""
        filtered = self.replace()
        matches = self["halls"].filter(contains_fragment("hall_name", fragment))
        filtered.only_hall = matches.agg(F.min("hall_id")).first()[0]
        if filtered.only_hall is None:
            raise LookupError(f"no hall's name contains {fragment!r}")
        return filtered

    def parts(self, name: str) -> list[DataFrame]:
        """Return the table's current parts, including their partition columns."""
        if name in self.frames:
            table_parts = [self.frames[name]]
        else:
            paths = (f"{folder}/{name}.parquet" for folder in self.folders)
            table_parts = [
                self.spark.read.schema(SCHEMAS[name]).parquet(path)
                for path in paths
                if exists(self.spark, path)
            ]
        if self.only_hall is None or "hall_id" not in SCHEMAS[name]:
            return table_parts
        return [part.filter(col("hall_id") == self.only_hall) for part in table_parts]

    def _union(self, name: str, parts: list[DataFrame]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"no {name}.parquet in {self.folders}")
        return reduce(
            DataFrame.unionByName, (part.drop(MONTH_PARTITION) for part in parts)
        )

    def results(self, period: Period | None = None) -> DataFrame:
        """Return the results for a period, or all results. Month partitions outside the period are pruned."""
        if period is None:
            return self["results"]
        month_filter = Period(month_start(period.start), period.end).contains(
            MONTH_PARTITION
        )
        return self._union(
            "results", _prune_month_partitions(self.parts("results"), month_filter)
        ).filter(period.contains())

    def results_on_dates(self, dates: list[str]) -> DataFrame:
        """Return the results of all halls on the given dates, formatted as by :func:`collect_distinct_dates`.

        The date filter is pushed down to the scan, so the cost of checking incoming data against the
        store scales with the dates it covers rather than with the size of the store.
        """
        months = sorted({f"{date[:-2]}01" for date in dates})
        parts = _prune_month_partitions(
            self.parts("results"), _is_in_dates(MONTH_PARTITION, months)
        )
        return self._union("results", parts).filter(_is_in_dates("play_date", dates))

    def results_on(self, hall_days: DataFrame) -> DataFrame:
        """Return the results matching the given ``hall_id`` and ``play_date`` pairs."""
        keys_df, dates = materialize_with_aggregates(
            hall_days.select("hall_id", "play_date").dropna().distinct(),
            collect_distinct_dates(),
        )
        return self.results_on_dates(dates).join(keys_df, keys_df.columns, "left_semi")

    def with_model(self, df: DataFrame, family: str | None = None) -> DataFrame:
        """Inner join to ``models`` to add ``model_name``, optionally keeping only names that contain ``family``."""
        models = self["models"]
        return df.join(
            (
                models.filter(contains_fragment("model_name", family))
                if family
                else models
            ),
            "model_id",
        )

    def of_family(self, df: DataFrame, family: str | None) -> DataFrame:
        """Filter like :meth:`with_model` but omit the name, for jobs that first aggregate by the more compact ID."""
        return self.with_model(df, family).drop("model_name")

    def of_known_halls(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose ``hall_id`` exists in ``halls``.

        The halls table grows with the data and may be too large to broadcast, so jobs apply this
        semi join after aggregating results wherever possible.
        """
        return df.join(self["halls"], "hall_id", "left_semi")

    def with_hall(self, df: DataFrame) -> DataFrame:
        """Inner join to ``halls`` to add ``hall_name``."""
        return df.join(self["halls"].select("hall_id", "hall_name"), "hall_id")

    def model_directory(self) -> DataFrame:
        """Return a lookup table from each exact ``model_name`` to its lowest ``model_id``."""
        return (
            self["models"]
            .groupBy("model_name")
            .agg(F.min("model_id").alias("model_id"))
        )

    def hall_directory(self) -> DataFrame:
        """Return a lookup table from each exact ``prefecture_name`` and ``hall_name`` pair to its lowest ``hall_id``."""
        return materialize(
            self["halls"]
            .join(self["prefectures"], "prefecture_id")
            .groupBy("prefecture_name", "hall_name")
            .agg(F.min("hall_id").alias("hall_id"))
        )


TableSource = str | PathLike | Tables
