"""Streaming state stored in Parquet tables that are updated exactly once per batch.

Late data is always accepted, so state can never be evicted. Spark's state store would keep the full
history on the executors and reload it whenever an executor is lost. A table uses no compute while
idle, and each batch lists and reads only the date partitions that its rows refer to.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farebook.schema import to_ddl
from farebook.sources.parquet import (
    empty_table,
    read_or_empty,
    overwrite_partitions,
    write_table,
)
from farebook.sources.paths import (
    exists,
    has_data_files,
    list_partition_entries,
    read_text,
    write_text,
)
from farebook.sources.scratch import unique_name
from farebook.sources.warehouse import WarehouseTable

BATCH = "batch"
TRIP_DATE = "trip_date"

# A date partition with more batch directories than this is compacted into one.
MOST_BATCH_FOLDERS = 32


def with_trip_date(df: DataFrame, time: Column | str) -> DataFrame:
    """Add the date of ``time`` as an integer such as 20240131, or 0 if ``time`` is null."""
    date_key = F.year(time) * 10_000 + F.month(time) * 100 + F.dayofmonth(time)
    return df.withColumn(TRIP_DATE, F.coalesce(date_key, F.lit(0)))


def claim_folder(spark: SparkSession, checkpoint: str, output: str) -> None:
    """Mark ``output`` as owned by the stream at ``checkpoint``.

    Raises ``ValueError`` if it has a different owner or holds another writer's data. A new
    checkpoint restarts batch IDs at 0, so it would overwrite or skip existing batches.
    """
    stream_id = _read_stream_id(spark, checkpoint)
    owner_id = read_text(spark, f"{output}/_STREAM")
    if owner_id != stream_id:
        if owner_id or has_data_files(spark, output):
            raise ValueError(
                f"{output} is not the output of the stream at {checkpoint}"
            )
        write_text(spark, f"{output}/_STREAM", stream_id)


def claim_table(spark: SparkSession, checkpoint: str, table: WarehouseTable) -> None:
    """Mark ``table`` as owned by the stream at ``checkpoint``, like :func:`claim_folder`.

    A database has no place for the ownership marker, so it is stored in the checkpoint.
    """
    if read_text(spark, f"{checkpoint}/table") != table.name:
        if not table.read().isEmpty():
            raise ValueError(
                f"{table.name} is not the output of the stream at {checkpoint}"
            )
        write_text(spark, f"{checkpoint}/table", table.name)


def _read_stream_id(spark: SparkSession, checkpoint: str) -> str:
    if not read_text(spark, f"{checkpoint}/stream"):
        write_text(spark, f"{checkpoint}/stream", unique_name("stream"))
    return read_text(spark, f"{checkpoint}/stream")


def for_each_batch(
    stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each batch's new or updated rows to ``sink``, which must be idempotent on replay."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(sink)


def stage_batch(
    spark: SparkSession, batch: DataFrame, folder: str, partition: str = TRIP_DATE
) -> tuple[DataFrame, list]:
    """Write ``batch`` to ``folder``; return the staged rows and their distinct ``partition`` values.

    Materializing a batch evaluates it once and lets downstream steps use adaptive query execution.
    """
    observation = Observation()
    write_table(
        batch.observe(observation, F.collect_set(partition).alias("touched")), folder
    )
    return read_or_empty(spark, folder, batch.schema), observation.get["touched"]


def read_date_partitions(
    spark: SparkSession, table: str, columns: Mapping[str, str], dates: Collection[int]
) -> DataFrame:
    """Read ``columns`` and ``trip_date`` for ``dates`` without listing the other partitions."""
    schema = columns | {TRIP_DATE: "int"}
    existing_dates = list_partition_entries(spark, table, TRIP_DATE, dates)
    if not existing_dates:
        return empty_table(spark, to_ddl(schema))
    reader = spark.read.schema(to_ddl(schema)).option("basePath", table)
    return reader.parquet(
        *[f"{table}/{TRIP_DATE}={date}" for date in existing_dates]
    ).select(*schema)


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table partitioned by date and then by batch ID.

    A batch replayed after a crash overwrites its own partitions and never reads their rows.
    """

    spark: SparkSession
    table: str
    columns: Mapping[str, str]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of a batch."""
        rebalanced = df.select(*self.columns, TRIP_DATE).hint("rebalance", TRIP_DATE)
        overwrite_partitions(
            rebalanced.withColumn(BATCH, F.lit(batch_id)), self.table, TRIP_DATE, BATCH
        )

    def before(self, batch_id: int, dates: Collection[int]) -> DataFrame:
        """Return earlier batches' rows for ``dates``, compacting fragmented partitions first."""
        self._finish_compaction()
        for date, batch_dirs in list_partition_entries(
            self.spark, self.table, TRIP_DATE, dates
        ).items():
            if len(batch_dirs) > MOST_BATCH_FOLDERS:
                compacted = self._read(batch_id, [date]).withColumn(
                    BATCH, F.lit(batch_id - 1)
                )
                write_table(
                    compacted.hint("rebalance"), f"{self.table}/_compaction/rows"
                )
                write_text(self.spark, f"{self.table}/_compaction/date", str(date))
                self._finish_compaction()
        return self._read(batch_id, dates)

    def _read(self, batch_id: int, dates: Collection[int]) -> DataFrame:
        existing = read_date_partitions(
            self.spark, self.table, self.columns | {BATCH: "bigint"}, dates
        )
        return existing.filter(F.col(BATCH) < batch_id).drop(BATCH)

    def _finish_compaction(self) -> None:
        """Commit any staged compaction to its partition. Safe to retry until marked complete."""
        staging_dir = f"{self.table}/_compaction"
        if date := read_text(self.spark, f"{staging_dir}/date"):
            compacted = read_or_empty(
                self.spark,
                f"{staging_dir}/rows",
                to_ddl(self.columns | {BATCH: "bigint"}),
            )
            write_table(compacted, f"{self.table}/{TRIP_DATE}={int(date)}", BATCH)
            write_text(self.spark, f"{staging_dir}/date", "")


@dataclass(frozen=True)
class MergingSink:
    """A sink that merges each batch into the affected table partitions exactly once.

    ``combine`` computes the new contents of those partitions from their existing rows and the batch.
    The result is staged in the checkpoint directory before any partition is overwritten. A batch
    replayed after a crash republishes the staged rows instead of merging a second time.
    """

    spark: SparkSession
    checkpoint: str
    partition: str
    combine: Callable[[DataFrame, DataFrame], DataFrame]
    read: Callable[[list], DataFrame]
    publish: Callable[[DataFrame, list], None]

    @classmethod
    def by_date(
        cls,
        spark: SparkSession,
        checkpoint: str,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        table: str,
        columns: Mapping[str, str],
    ) -> "MergingSink":
        """Create a sink for the date-partitioned Parquet table at ``table``."""
        claim_folder(spark, checkpoint, table)
        return cls(
            spark,
            checkpoint,
            TRIP_DATE,
            combine,
            read=lambda dates: read_date_partitions(spark, table, columns, dates),
            publish=lambda df, _: overwrite_partitions(df, table, TRIP_DATE),
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        updates, affected_partitions = stage_batch(
            self.spark, batch, f"{self.checkpoint}/changes", self.partition
        )
        if not affected_partitions:
            return
        staging_dir = f"{self.checkpoint}/staged"
        if not exists(self.spark, marker := f"{staging_dir}/_BATCH_{batch_id}"):
            write_table(
                self.combine(self.read(affected_partitions), updates), staging_dir
            )
            write_text(self.spark, marker, "")
        self.publish(
            read_or_empty(self.spark, staging_dir, batch.schema), affected_partitions
        )
