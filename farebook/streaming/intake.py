"""Streaming ingestion jobs that clean trips, deduplicate them or route them by lateness."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farebook.functions.money import to_dollars_or_zero, sum_cents
from farebook.functions.trips import pickup_date, pickup_month
from farebook.functions.wallclock import month_start
from farebook.operators.clean import clean_trips
from farebook.operators.joins import JoinStats, balanced_join, size_metrics
from farebook.schema import (
    CLEAN_TRIP_SCHEMA,
    MONTH,
    PICKUP,
    RAW_TRIP_SCHEMA,
    TOTAL,
    TRIP_KEY,
    to_ddl,
)
from farebook.sources.parquet import (
    read_or_empty,
    overwrite_partitions,
    unsorted_writes,
)
from farebook.streaming.state import (
    BATCH,
    TRIP_DATE,
    AppendOnlyTable,
    claim_folder,
    for_each_batch,
    stage_batch,
    with_trip_date,
)

# Deduplication key: records that match on these columns are the same bill.
BILL_SCHEMA = {
    name: RAW_TRIP_SCHEMA[name] for name in (*TRIP_KEY, "payment_type", TOTAL)
}

ON_TIME = "trips"
LATE = "adjustments"
QUARANTINED = "quarantine"


def clean_continuously(
    trips: DataFrame, zone: str, checkpoint: str
) -> DataStreamWriter:
    """Append cleaned trips to ``zone``, partitioned by month, using the exactly-once file sink."""
    return _append_files(clean_trips(trips, [MONTH]), zone, checkpoint, MONTH)


def read_cleaned(spark: SparkSession, zone: str) -> DataFrame:
    """Read the cleaned trips from all committed batches."""
    return read_or_empty(spark, zone, to_ddl(CLEAN_TRIP_SCHEMA | {MONTH: "string"}))


def clean_fleets(
    fleet_streams: Mapping[str, DataFrame], zone: str, checkpoint: str
) -> DataStreamWriter:
    """Append cleaned trips from each fleet's stream to one table, partitioned by fleet and month.

    The checkpoint is tied to this set of fleets, but not to their order.
    """
    cleaned_dfs = [
        clean_trips(fleet_streams[fleet], [MONTH]).withColumn("fleet", F.lit(fleet))
        for fleet in sorted(fleet_streams)
    ]
    return _append_files(
        reduce(DataFrame.union, cleaned_dfs), zone, checkpoint, "fleet", MONTH
    )


def read_fleets(spark: SparkSession, zone: str) -> DataFrame:
    """Read the trips from all batches committed by :func:`clean_fleets`."""
    return read_or_empty(
        spark, zone, to_ddl({"fleet": "string"} | CLEAN_TRIP_SCHEMA | {MONTH: "string"})
    )


def _append_files(
    df: DataFrame, table: str, checkpoint: str, *partition_cols: str
) -> DataStreamWriter:
    claim_folder(df.sparkSession, checkpoint, table)
    writer = df.writeStream.format("parquet").partitionBy(*partition_cols)
    return writer.options(path=table, checkpointLocation=checkpoint)


def dedupe_bills(trips: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Append only the first occurrence of each bill to ``table``, however late duplicates arrive.

    The output table also serves as the deduplication state. Duplicates share a pickup time, so each
    batch scans only its own pickup date partitions, once, and keeps the stored bills whose hash
    matches an incoming bill. A single aggregation then compares them; unlike a join, it treats
    nulls as equal and combines heavily duplicated records before the shuffle.
    """
    spark = trips.sparkSession
    claim_folder(spark, checkpoint, table)
    output_table = AppendOnlyTable(spark, table, BILL_SCHEMA)
    # A trip may have any number of bills, but each is stored once, so stored hashes are not skewed.
    bill_hash = F.xxhash64(*BILL_SCHEMA).alias("bill_hash")

    def append_new_bills(batch_df: DataFrame, batch_id: int) -> None:
        hash_metrics = Observation()
        batch_df = batch_df.observe(
            hash_metrics, *size_metrics(batch_df.select(bill_hash))
        )
        staged_df, dates = stage_batch(spark, batch_df, f"{checkpoint}/incoming")
        hash_matches = balanced_join(
            output_table.before(batch_id, dates).select("*", bill_hash),
            staged_df.select(bill_hash),
            ["bill_hash"],
            "left_semi",
            row_stats=JoinStats(unique_keys=True),
            stored_stats=JoinStats(**hash_metrics.get),
        )
        new_bills = (
            hash_matches.unionByName(staged_df, allowMissingColumns=True)
            .groupBy(*BILL_SCHEMA, TRIP_DATE)
            .agg(F.count("bill_hash").alias("n_stored"))
            .filter(F.col("n_stored") == 0)
        )
        output_table.append(new_bills, batch_id)

    return for_each_batch(
        with_trip_date(trips.select(*BILL_SCHEMA), PICKUP), checkpoint, append_new_bills
    )


def read_bills(spark: SparkSession, table: str) -> DataFrame:
    """Read all deduplicated bills written so far."""
    return read_or_empty(spark, table, to_ddl(BILL_SCHEMA))


def route_by_lateness(trips: DataFrame, root: str, checkpoint: str) -> DataStreamWriter:
    """Route each trip to one of three tables under ``root``, to keep closed months stable.

    Trips picked up in their file's month are on time, and earlier ones are adjustments. Trips with
    a null or later pickup month are quarantined. A single write populates all three tables,
    partitioned by batch ID, so a retried batch overwrites its own rows.
    """
    claim_folder(trips.sparkSession, checkpoint, root)
    trip_month = pickup_month()
    file_month = month_start(MONTH)
    output = (
        F.when(trip_month == file_month, ON_TIME)
        .when(trip_month < file_month, LATE)
        .otherwise(QUARANTINED)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with unsorted_writes(batch_df.sparkSession):
            overwrite_partitions(
                batch_df.withColumn(BATCH, F.lit(batch_id)), root, "output", BATCH
            )

    return for_each_batch(trips.withColumn("output", output), checkpoint, write_batch)


def read_routed(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Read the :data:`ON_TIME`, :data:`LATE` or :data:`QUARANTINED` table."""
    return read_or_empty(spark, f"{root}/output={output}", to_ddl(RAW_TRIP_SCHEMA))


def summarize_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Return on-time and late trip counts and dollar totals per pickup date."""
    on_time_df = read_routed(spark, root, ON_TIME).withColumn("is_late", F.lit(False))
    late_df = read_routed(spark, root, LATE).withColumn("is_late", F.lit(True))
    is_late = F.col("is_late")
    return (
        on_time_df.unionByName(late_df)
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(
            F.count_if(~is_late).alias("n_on_time"),
            to_dollars_or_zero(sum_cents(TOTAL, where=~is_late)).alias(
                "on_time_amount"
            ),
            F.count_if(is_late).alias("n_late"),
            to_dollars_or_zero(sum_cents(TOTAL, where=is_late)).alias("late_amount"),
        )
    )
