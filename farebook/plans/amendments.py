"""Merge vendor corrections and voids into stored trips.

The amended table is always derived from the published trips and the full amendment log, never
from its own previous state. The result is therefore independent of how amendments are batched or
ordered, and an interrupted merge can be recovered by rerunning it.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebook.functions.numbers import all_not_null
from farebook.operators.clean import cast_columns, project
from farebook.operators.joins import balanced_join
from farebook.schema import (
    AMENDMENT_SCHEMA,
    MONTH,
    PICKUP,
    RAW_TRIP_SCHEMA,
    TOTAL,
    TRIP_KEY,
    to_ddl,
)
from farebook.sources.months import (
    in_months,
    month_folder,
    get_month_fingerprints,
    get_distinct_months,
    replace_months,
)
from farebook.sources.parquet import read_or_empty, write_table
from farebook.sources.paths import (
    has_data_files,
    read_text,
    require_disjoint_paths,
    write_text,
)
from farebook.sources.scratch import release, materialize_with_metrics

AMENDABLE_COLUMNS = ("payment_type", "tip_amount", TOTAL)

_CHANGE_COLUMNS = ("amendment_id", "amended_at", "change_kind", *AMENDABLE_COLUMNS)
_LOG_SCHEMA = {name: AMENDMENT_SCHEMA[name] for name in (*TRIP_KEY, *_CHANGE_COLUMNS)}


def latest_amendment_values(*columns: str) -> Column:
    """Return an aggregate that selects ``columns`` from the latest amendment.

    A null ``amended_at`` ranks lowest, and ties are broken by ``amendment_id``.
    """
    return F.max_by(F.struct(*columns), F.struct("amended_at", "amendment_id"))


def merge_amendments(
    amendments: DataFrame, source: str, table: str, quarantine: str
) -> DataFrame:
    """Update and return ``table``: the ``source`` trips with their latest amendments applied.

    Both are partitioned by month, and ``source`` is never modified. A void deletes all rows of the
    trip. Any other amendment is an upsert: its non-null values update the matching rows, or an
    unmatched trip is inserted with a null month. ``quarantine`` is overwritten with this batch's
    amendments that have an incomplete trip key.

    Earlier amendments are logged, so replaying them is a no-op. A month is rewritten only if one
    of its trips has a new latest amendment, or its files in ``source`` have changed.
    """
    spark = amendments.sparkSession
    log_path = f"{table}/_amendments/log"
    manifest_path = f"{table}/_SOURCES"
    require_disjoint_paths(spark, source, table, quarantine)
    trips = read_or_empty(spark, source, _read_merged_schema(spark, source))
    schema = trips.withColumn("amendment_id", F.lit(None).cast("bigint")).schema
    incoming = cast_columns(project(amendments, list(_LOG_SCHEMA)), _LOG_SCHEMA).filter(
        all_not_null(TRIP_KEY)
    )
    write_table(amendments.filter(~all_not_null(TRIP_KEY)), quarantine)

    new_pickup = F.when(F.col("is_new"), F.col(PICKUP))
    latest, new_range = materialize_with_metrics(
        _get_latest_changes(
            read_or_empty(spark, log_path, to_ddl(_LOG_SCHEMA)), incoming
        ),
        first=F.min(new_pickup).cast("string"),
        last=F.max(new_pickup).cast("string"),
    )
    fingerprints = get_month_fingerprints(spark, source)
    manifest = json.loads(read_text(spark, manifest_path) or "{}")
    stale_months = {
        month
        for month in fingerprints | manifest
        if fingerprints.get(month) != manifest.get(month)
    }
    if new_range["first"] and (other_months := fingerprints.keys() - stale_months):
        candidates = trips.filter(
            in_months(other_months)
            & F.col(PICKUP).between(new_range["first"], new_range["last"])
        )
        keys = latest.filter("is_new").select(*TRIP_KEY)
        stale_months.update(
            get_distinct_months(balanced_join(candidates, keys, TRIP_KEY, "left_semi"))
        )

    if stale_months or new_range["first"]:
        # Mark the months as unfinished in the manifest until all writes succeed.
        write_text(
            spark,
            manifest_path,
            json.dumps(manifest | dict.fromkeys(stale_months, "unfinished")),
        )
        if stale_months:
            joined = balanced_join(
                trips.filter(in_months(stale_months)), latest, TRIP_KEY, "left"
            )
            replace_months(_apply_amendments(joined, schema), table, stale_months)
        _insert_unmatched_corrections(latest, table, schema)
        latest.filter("is_new").select(*TRIP_KEY, "change.*").write.mode(
            "append"
        ).parquet(log_path)
        write_text(spark, manifest_path, json.dumps(fingerprints))
    release(latest)
    return read_or_empty(spark, table, schema)


def _read_merged_schema(spark: SparkSession, source: str) -> StructType:
    """Return the schema merged across all months, so the amended table loses no columns."""
    if not has_data_files(spark, source):
        return StructType.fromDDL(to_ddl(RAW_TRIP_SCHEMA))
    df = spark.read.option("mergeSchema", "true").parquet(source)
    return df.withColumn(MONTH, F.col(MONTH).cast("string")).schema


def _get_latest_changes(logged: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each trip's latest ``change``, with ``is_new`` set if it isn't already in the log."""
    combined = logged.withColumn("is_new", F.lit(False)).union(
        incoming.withColumn("is_new", F.lit(True))
    )
    precedence = F.struct("amended_at", "amendment_id", ~F.col("is_new"))
    latest = F.max_by(
        F.struct(F.struct(*_CHANGE_COLUMNS).alias("change"), "is_new"), precedence
    )
    return (
        combined.groupBy(*TRIP_KEY)
        .agg(latest.alias("winner"))
        .select(*TRIP_KEY, "winner.*")
    )


def _apply_amendments(df: DataFrame, schema: StructType) -> DataFrame:
    """Drop voided rows, apply the non-null values in ``change``, and cast to ``schema``."""

    def get_amended_value(name: str) -> Column:
        original = (
            F.col(name) if name.lower() in map(str.lower, df.columns) else F.lit(None)
        )
        is_amendable = name.lower() in ("amendment_id", *AMENDABLE_COLUMNS)
        return F.coalesce(f"change.{name}", original) if is_amendable else original

    non_voided = df.filter(~F.col("change.change_kind").eqNullSafe("void"))
    return non_voided.select(
        [
            get_amended_value(field.name).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def _insert_unmatched_corrections(
    latest: DataFrame, table: str, schema: StructType
) -> None:
    """Write corrections not applied in any month as trips in the null-month partition."""
    amended = read_or_empty(latest.sparkSession, table, schema).dropna(
        subset=[MONTH, "amendment_id"]
    )
    applied_ids = amended.select(F.col("amendment_id").alias("applied")).distinct()
    unmatched = latest.join(
        applied_ids, F.col("change.amendment_id") == F.col("applied"), "left_anti"
    )
    write_table(
        _apply_amendments(unmatched, schema).drop(MONTH), month_folder(table, None)
    )
