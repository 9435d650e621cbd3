"""Data lake layout and the source files ingested into it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.schema import MONTH
from farebook.sources.months import in_months
from farebook.sources.parquet import read_table

MONTH_PLACEHOLDER = "{month}"


@dataclass(frozen=True)
class Lake:
    """Three Parquet zones under one root, each partitioned by month."""

    root: str

    @property
    def raw(self) -> str:
        """Path to the raw trips, stored exactly as delivered."""
        return f"{self.root}/raw"

    @property
    def transform(self) -> str:
        """Path to the cleaned trip table."""
        return f"{self.root}/transform"

    @property
    def compute(self) -> str:
        """Path to the daily totals, ready to load into the warehouse."""
        return f"{self.root}/compute"

    @property
    def zones(self) -> tuple[str, ...]:
        """Paths to all three zones."""
        return self.raw, self.transform, self.compute


@dataclass(frozen=True)
class Delivery:
    """A Parquet source and the months to ingest from it."""

    path: str
    months: Sequence[str]
    trips: DataFrame


def open_deliveries(
    spark: SparkSession, source: str, months: Sequence[str]
) -> list[Delivery]:
    """Resolve the source files for ``months``, reading only their schemas and month values.

    ``source`` is a path with a ``{month}`` placeholder, a table whose ``file_month`` column holds
    each row's delivery month, or a single month's file.

    Only a completely empty source clears a month. A non-empty source that lacks a requested month
    is assumed to be the wrong file and raises ``ValueError``.
    """
    if MONTH_PLACEHOLDER not in source:
        return [_open_delivery(spark, source, months)]
    return [
        _open_delivery(spark, source.replace(MONTH_PLACEHOLDER, month), [month])
        for month in months
    ]


def _open_delivery(spark: SparkSession, path: str, months: Sequence[str]) -> Delivery:
    trips = read_table(spark, path)
    month_col = next((name for name in trips.columns if name.lower() == MONTH), None)
    if month_col:
        trips = trips.withColumnRenamed(month_col, MONTH)
        requested_month = F.when(in_months(months), F.col(MONTH))
        found_months = {
            month for (month,) in trips.select(requested_month).distinct().collect()
        }
        if found_months and (missing_months := sorted(set(months) - found_months)):
            raise ValueError(
                f"{path} has trips, but none of {', '.join(missing_months)}"
            )
        return Delivery(path, months, trips)
    if len(months) != 1:
        raise ValueError(
            f"{path} has no {MONTH} column, so it can only deliver one month"
        )
    return Delivery(path, months, trips.withColumn(MONTH, F.lit(months[0])))
