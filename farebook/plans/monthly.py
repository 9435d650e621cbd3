"""The monthly pipeline: ingest, transform, compute and load, chained through persisted outputs.

Each stage processes all requested months in one Spark job, so a backfill uses the whole cluster.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from farebook.operators.clean import clean_trips, resolve_columns
from farebook.operators.shape import report
from farebook.operators.totals import amount_by_day
from farebook.plans.stages import write_raw_zone
from farebook.schema import (
    CLEAN_TRIP_SCHEMA,
    DAILY_TOTAL_SCHEMA,
    MONTH,
    REQUIRED_COLUMNS,
    to_ddl,
)
from farebook.sources.lake import Lake, open_deliveries
from farebook.sources.months import (
    validate_months,
    in_months,
    read_months_by_schema,
    replace_months,
)
from farebook.sources.parquet import Shape, empty_table, read_or_empty
from farebook.sources.paths import require_disjoint_paths
from farebook.sources.warehouse import WarehouseTable

STAGES = ("ingest", "transform", "compute", "load")


@dataclass(frozen=True)
class MonthlyPipeline:
    """Pipeline for one source, lake and warehouse table. Each stage overwrites the given months."""

    spark: SparkSession
    source: str
    lake: Lake
    table: WarehouseTable

    def run_stage(self, stage: str, months: Sequence[str]) -> Shape:
        """Run one of :data:`STAGES` for ``months`` and log its output row and column counts."""
        handlers = dict(
            zip(STAGES, (self._ingest, self._transform, self._compute, self._load))
        )
        return report(**{stage: handlers[stage](months)})[stage]

    def output(self, stage: str, months: Sequence[str]) -> DataFrame:
        """Read the output of ``stage`` for ``months``, returning raw trips in the cleaned schema."""
        if stage == "ingest":
            raw_dfs = read_months_by_schema(self.spark, self.lake.raw, months)
            return reduce(
                DataFrame.unionByName, [clean_trips(raw, [MONTH]) for raw in raw_dfs]
            )
        if stage == "transform":
            df = read_or_empty(
                self.spark,
                self.lake.transform,
                to_ddl(CLEAN_TRIP_SCHEMA | {MONTH: "string"}),
            )
        elif stage == "compute":
            df = read_or_empty(
                self.spark, self.lake.compute, to_ddl(DAILY_TOTAL_SCHEMA)
            )
        else:
            df = self.table.read()
        return df.filter(in_months(months))

    def _ingest(self, months: Sequence[str]) -> Shape:
        deliveries = open_deliveries(self.spark, self.source, months)
        for delivery in deliveries:
            resolve_columns(delivery.trips, REQUIRED_COLUMNS)
            require_disjoint_paths(
                self.spark, delivery.path, *self.lake.zones, *self.table.folders
            )
        return write_raw_zone(self.spark, deliveries, self.lake)

    def _transform(self, months: Sequence[str]) -> Shape:
        return replace_months(
            self.output("ingest", months), self.lake.transform, months
        )

    def _compute(self, months: Sequence[str]) -> Shape:
        totals = amount_by_day(self.output("transform", months), per=[MONTH])
        return replace_months(totals, self.lake.compute, months)

    def _load(self, months: Sequence[str]) -> Shape:
        totals = self.output("compute", months)
        self.table.replace_months(totals, months)
        return Shape(totals.count(), len(totals.columns))


def run_months(
    spark: SparkSession,
    source: str,
    root: str,
    months: str | Iterable[str],
    table: WarehouseTable,
) -> dict[str, Shape]:
    """Process ``months`` from the source files into ``table`` and return each stage's counts.

    Months and required columns are validated before anything is written, and a failed stage stops
    the pipeline. Reruns are idempotent: every stage overwrites the month instead of appending.
    """
    months = validate_months(months)
    if not months:
        table.create_if_missing(empty_table(spark, to_ddl(DAILY_TOTAL_SCHEMA)))
        return {}
    pipeline = MonthlyPipeline(spark, source, Lake(root), table)
    return {stage: pipeline.run_stage(stage, months) for stage in STAGES}
