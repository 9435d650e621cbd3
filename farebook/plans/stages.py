"""The ingest, transform, compute and load stages as standalone jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

from farebook.operators.clean import clean_trips, project
from farebook.operators.shape import report
from farebook.operators.views import TRIPS_VIEW, vendor_then_day_totals
from farebook.sources.lake import Delivery, Lake, open_deliveries
from farebook.sources.months import validate_months, read_month, replace_months
from farebook.sources.parquet import Shape, read_table, write_table
from farebook.sources.paths import require_disjoint_paths
from farebook.sources.warehouse import WarehouseTable


def run_ingest(
    spark: SparkSession, source: str, root: str, months: str | Iterable[str]
) -> dict[str, Shape]:
    """Ingest the files for ``months`` unchanged into the raw zone, overwriting only those months.

    See :func:`farebook.sources.lake.open_deliveries` for the supported forms of ``source``.
    """
    deliveries = open_deliveries(spark, source, validate_months(months))
    return report(raw=write_raw_zone(spark, deliveries, Lake(root)))


def write_raw_zone(
    spark: SparkSession, deliveries: Sequence[Delivery], lake: Lake
) -> Shape:
    """Write ``deliveries`` to the raw zone, preserving the schema of each."""
    for delivery in deliveries:
        require_disjoint_paths(spark, delivery.path, lake.raw)
    shapes = [
        replace_months(batch.trips, lake.raw, batch.months) for batch in deliveries
    ]
    max_columns = max((shape.n_columns for shape in shapes), default=0)
    return Shape(sum(shape.n_rows for shape in shapes), max_columns)


def run_transform(spark: SparkSession, source: str, target: str) -> dict[str, Shape]:
    """Clean the raw trips at ``source`` and write them to ``target`` in a single pass."""
    require_disjoint_paths(spark, source, target)
    projected = project(read_table(spark, source))
    output_shape = write_table(clean_trips(projected), target)
    return report(
        projected=Shape(output_shape.n_rows, len(projected.columns)),
        transformed=output_shape,
    )


def run_compute(
    spark: SparkSession, source: str, target: str, view: str = TRIPS_VIEW
) -> dict[str, Shape]:
    """Aggregate the cleaned trips at ``source`` by vendor, then by day of month, into ``target``.

    The totals are computed in SQL with the trips registered as ``view``, which stays in the session.
    """
    require_disjoint_paths(spark, source, target)
    trips = read_table(spark, source)
    totals = vendor_then_day_totals(trips, view=view).select("day", "sum_amount_by_day")
    output_shape = write_table(totals, target)
    return report(
        transformed=Shape(trips.count(), len(trips.columns)), computed=output_shape
    )


def run_load(
    spark: SparkSession,
    source: str,
    table: WarehouseTable,
    months: str | Iterable[str] | None = None,
) -> None:
    """Append the Parquet totals at ``source`` to ``table``, in full or one batch per given month.

    The load is append-only and not idempotent: loading a batch twice duplicates its rows.
    """
    if months is None:
        table.append(read_table(spark, source))
        return
    for batch in [
        read_month(spark, source, month) for month in validate_months(months)
    ]:
        table.append(batch)
