"""Streaming jobs for vendor amendments, which are delivered at least once and in any order."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farebook.functions.numbers import all_not_null
from farebook.functions.wallclock import DAY, to_seconds
from farebook.operators.joins import JoinStats, balanced_join, size_metrics
from farebook.plans.amendments import latest_amendment_values
from farebook.schema import (
    AMENDMENT_SCHEMA,
    DROPOFF,
    MONTH,
    PICKUP,
    RAW_TRIP_SCHEMA,
    TOTAL,
    TRIP_KEY,
    to_ddl,
)
from farebook.sources.parquet import read_or_empty, write_table
from farebook.streaming.state import (
    BATCH,
    TRIP_DATE,
    AppendOnlyTable,
    MergingSink,
    claim_folder,
    for_each_batch,
    stage_batch,
    with_trip_date,
)

# Columns retained from each trip's latest amendment.
_LATEST_COLUMNS = ("amendment_id", "amended_at", "change_kind", TOTAL, "note")
_MESSAGE_SCHEMA = {
    name: AMENDMENT_SCHEMA[name] for name in (*TRIP_KEY, *_LATEST_COLUMNS)
}
_STATE_SCHEMA = _MESSAGE_SCHEMA | {"n_amendments": "bigint"}

# Columns buffered from each feed so that its rows can be joined in later batches.
_BUFFER_SCHEMAS = {
    "trips": {name: RAW_TRIP_SCHEMA[name] for name in (*TRIP_KEY, MONTH, TOTAL)},
    "amendments": {
        name: AMENDMENT_SCHEMA[name]
        for name in (*TRIP_KEY, "amendment_id", "received_at", "change_kind", TOTAL)
    },
}

_PAIR_SCHEMA = (
    "amendment_id bigint, change_kind string, matched boolean, "
    f"{MONTH} string, old_total double, new_total double"
)


def keep_current_amendments(
    amendments: DataFrame, table: str, checkpoint: str
) -> DataStreamWriter:
    """Upsert each trip's latest amendment and its distinct amendment count.

    Messages are logged in the checkpoint directory, partitioned by pickup date. Each batch
    recomputes only its affected trips from the log, so duplicates and arrival order have no effect.
    """

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = balanced_join(
            existing_df, updates_df.select(*TRIP_KEY), TRIP_KEY, "left_anti"
        )
        return unchanged_df.unionByName(updates_df.hint("rebalance", TRIP_DATE))

    spark = amendments.sparkSession
    sink = MergingSink.by_date(spark, checkpoint, upsert, table, _STATE_SCHEMA)
    message_log = AppendOnlyTable(spark, f"{checkpoint}/messages", _MESSAGE_SCHEMA)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df, dates = stage_batch(spark, batch_df, f"{checkpoint}/incoming")
        history_df = message_log.before(batch_id, dates)
        latest_df = (
            balanced_join(
                history_df, staged_df.select(*TRIP_KEY), TRIP_KEY, "left_semi"
            )
            .unionByName(staged_df)
            .groupBy(*TRIP_KEY, TRIP_DATE)
            .agg(
                latest_amendment_values(*_LATEST_COLUMNS).alias("latest"),
                F.count_distinct("amendment_id").alias("n_amendments"),
            )
        )
        sink(
            latest_df.select(*TRIP_KEY, "latest.*", "n_amendments", TRIP_DATE), batch_id
        )
        message_log.append(staged_df, batch_id)

    messages = amendments.filter(all_not_null(TRIP_KEY)).select(*_MESSAGE_SCHEMA)
    return for_each_batch(with_trip_date(messages, PICKUP), checkpoint, merge_batch)


def read_current_amendments(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest amendment for each amended trip, including voided trips."""
    return read_or_empty(spark, table, to_ddl(_STATE_SCHEMA))


def pair_amendments(
    trips: DataFrame,
    amendments: DataFrame,
    root: str,
    checkpoint: str,
    within: int = 7 * DAY,
) -> DataStreamWriter:
    """Join amendments to trips on the trip key, regardless of which side arrives first.

    An amendment must have been received no more than ``within`` seconds after the drop-off. A match
    is written in the first batch where both sides are available.

    Without a watermark, a stream-stream join would retain every trip in the state store and send
    all duplicates of a trip to one task. Rows are buffered in Parquet under ``root`` instead. Each
    batch reads only its own drop-off date partitions and forms one side of each join, so buffered
    rows are never rejoined to each other. Each trip enters only one of the joins, and size metrics
    for new rows are collected while they are staged.
    """
    spark = trips.sparkSession
    claim_folder(spark, checkpoint, root)
    trip_log, message_log = (
        AppendOnlyTable(spark, f"{root}/{feed}", schema)
        for feed, schema in _BUFFER_SCHEMAS.items()
    )
    is_in_window = (to_seconds("received_at") - to_seconds(DROPOFF)).between(0, within)
    is_trip = F.col("feed") == "trips"

    def select_changes(df: DataFrame) -> DataFrame:
        new_total = F.col(TOTAL).alias("new_total")
        return df.filter(is_in_window).select(
            *TRIP_KEY, "amendment_id", "change_kind", new_total
        )

    def select_originals(df: DataFrame) -> DataFrame:
        return df.select(*TRIP_KEY, MONTH, F.col(TOTAL).alias("old_total"))

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        trip_metrics = Observation()
        id_metrics = Observation()
        change_metrics = Observation()
        batch_df = batch_df.observe(
            trip_metrics, *size_metrics(select_originals(batch_df), where=is_trip)
        )
        batch_df = batch_df.observe(
            id_metrics, *size_metrics(batch_df.select("amendment_id"), where=~is_trip)
        )
        staged_df, dates = stage_batch(spark, batch_df, f"{checkpoint}/incoming")
        new_trips, messages = (
            staged_df.filter(F.col("feed") == feed) for feed in _BUFFER_SCHEMAS
        )

        old_messages = message_log.before(batch_id, dates)
        deduped_df = _deduplicate_messages(
            messages.select(old_messages.columns),
            old_messages,
            JoinStats(**id_metrics.get),
        )
        deduped_df = deduped_df.observe(
            change_metrics,
            *size_metrics(select_changes(deduped_df), where=is_in_window),
        )
        new_messages, amended_dates = stage_batch(
            spark, deduped_df, f"{checkpoint}/unseen"
        )
        old_trips = trip_log.before(batch_id, amended_dates)

        trip_stats = JoinStats(**trip_metrics.get)
        change_stats = JoinStats(**change_metrics.get)
        old_trip_matches = balanced_join(
            select_originals(old_trips),
            select_changes(new_messages),
            TRIP_KEY,
            stored_stats=change_stats,
        )
        new_trip_matches = balanced_join(
            select_changes(old_messages.unionByName(new_messages)),
            select_originals(new_trips),
            TRIP_KEY,
            # The total message size is known only if these dates have no buffered messages.
            row_stats=JoinStats() if old_messages.inputFiles() else change_stats,
            stored_stats=trip_stats,
        )
        pairs = old_trip_matches.unionByName(new_trip_matches)
        matched_df = pairs.drop(*TRIP_KEY).withColumn("matched", F.lit(True))
        write_table(matched_df, f"{root}/pairs/{BATCH}={batch_id}")
        trip_log.append(new_trips, batch_id)
        message_log.append(new_messages, batch_id)

    combined_df = _tag_with_feed(
        trips.filter(all_not_null(TRIP_KEY)), "trips"
    ).unionByName(_tag_with_feed(amendments, "amendments"), allowMissingColumns=True)
    return for_each_batch(with_trip_date(combined_df, DROPOFF), checkpoint, join_batch)


def read_amendment_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Read all amendment-trip matches, plus one row for each amendment that is still unmatched."""
    pairs = read_or_empty(spark, f"{root}/pairs", _PAIR_SCHEMA)
    unmatched_df = (
        read_or_empty(
            spark, f"{root}/amendments", to_ddl(_BUFFER_SCHEMAS["amendments"])
        )
        .join(pairs.select("amendment_id").distinct(), "amendment_id", "left_anti")
        .select("amendment_id", "change_kind", F.col(TOTAL).alias("new_total"))
        .withColumn("matched", F.lit(False))
    )
    return pairs.unionByName(unmatched_df, allowMissingColumns=True)


def _tag_with_feed(df: DataFrame, feed: str) -> DataFrame:
    return df.select(*_BUFFER_SCHEMAS[feed], F.lit(feed).alias("feed"))


def _deduplicate_messages(
    messages: DataFrame, old_messages: DataFrame, id_stats: JoinStats
) -> DataFrame:
    """Deduplicate ``messages`` and drop those whose ID is already in ``old_messages``.

    ``id_stats`` holds the join statistics for the incoming amendment IDs.
    """
    join_key = ["amendment_id"]
    duplicate_ids = balanced_join(
        old_messages.select(join_key),
        messages.select(join_key),
        join_key,
        "left_semi",
        row_stats=JoinStats(unique_keys=True),
        stored_stats=id_stats,
    )
    return messages.distinct().join(duplicate_ids, join_key, "left_anti")
