"""Warehouse tables backed by the Spark catalog or a JDBC database."""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.schema import MONTH
from farebook.sources.months import validate_months, in_months, replace_months
from farebook.sources.parquet import overwrite_table
from farebook.sources.paths import has_data_files, move_data, resolve_path
from farebook.sources.scratch import unique_name

# Validates the staged rows of a load and raises to prevent them from being published.
Check = Callable[[DataFrame], None]


class WarehouseTable(ABC):
    """A target table for batch loads. Each load creates the table if it does not exist.

    Columns are matched by name, ignoring case and order. A batch with mismatched columns or types
    is rejected before anything is written. If a load or its ``check`` fails, the table is left
    unchanged.
    """

    name: str

    @property
    def folders(self) -> tuple[str, ...]:
        """The directories that loads write to, which must not overlap a job's other paths."""
        return ()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    @abstractmethod
    def append(self, batch_df: DataFrame) -> None:
        """Append ``batch_df`` without overwriting or merging existing rows."""

    @abstractmethod
    def replace(self, batch_df: DataFrame, check: Check | None = None) -> None:
        """Overwrite the entire table with ``batch_df``."""

    @abstractmethod
    def replace_months(
        self, batch_df: DataFrame, months: Collection[str], check: Check | None = None
    ) -> None:
        """Overwrite each of ``months`` from ``batch_df``, clearing those with no rows in it."""

    def create_if_missing(self, template_df: DataFrame) -> None:
        """Create an empty table with the schema of ``template_df`` if it does not exist."""
        self.replace_months(template_df, [])

    def _fitted(self, batch_df: DataFrame, target_df: DataFrame) -> DataFrame:
        """Validate the batch schema and align its column order and case with ``target_df``."""
        if _column_types(target_df) != _column_types(batch_df):
            raise ValueError(
                f"{self.name} holds {target_df.dtypes}, but the batch has {batch_df.dtypes}"
            )
        batch_columns = {name.lower(): name for name in batch_df.columns}
        return batch_df.select(
            [
                F.col(batch_columns[name.lower()]).alias(name)
                for name in target_df.columns
            ]
        )


@dataclass(frozen=True)
class CatalogTable(WarehouseTable):
    """An external Parquet table at ``path``, partitioned by month if it has a month column.

    If the table is missing from the session's catalog, it is re-registered from the existing files.
    """

    spark: SparkSession
    name: str
    path: str

    @property
    def folders(self) -> tuple[str, ...]:
        return (self.path,)

    def read(self) -> DataFrame:
        self._attach()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, batch_df: DataFrame) -> None:
        if self._attach():
            self._fitted(batch_df, self.spark.table(self.name)).write.insertInto(
                self.name
            )
        else:
            self._create(batch_df)

    def replace(self, batch_df: DataFrame, check: Check | None = None) -> None:
        if self._attach():
            batch_df = self._fitted(batch_df, self.spark.table(self.name))
        _, staging_dir = self._stage(batch_df, check)
        # The remaining steps only move files. If they fail, the new rows stay in staging.
        self._create(batch_df.limit(0))
        move_data(self.spark, staging_dir, self.path)
        _delete_staging_dir(self.spark, staging_dir)
        if MONTH in self.read().columns:
            self.spark.catalog.recoverPartitions(self.name)

    def replace_months(
        self, batch_df: DataFrame, months: Collection[str], check: Check | None = None
    ) -> None:
        months = validate_months(months)
        if check:
            staged_df, staging_dir = self._stage(
                batch_df.filter(in_months(months)), check
            )
            self.replace_months(staged_df, months)
            _delete_staging_dir(self.spark, staging_dir)
        elif not self._attach():
            self._create(batch_df.filter(in_months(months)))
        elif months:
            batch_df = self._fitted(batch_df, self.spark.table(self.name))
            # INSERT OVERWRITE would clear the partition first, losing data if the write failed.
            replace_months(batch_df, self._location(), months)
            partitions = " ".join(
                f"PARTITION ({MONTH} = '{month}')" for month in months
            )
            self._run(f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partitions}")

    def _stage(self, batch_df: DataFrame, check: Check | None) -> tuple[DataFrame, str]:
        """Stage and validate the batch in a new sibling directory; return its data and path."""
        staging_dir = f"{self._location().rpartition('/')[0]}/{unique_name('staging')}"
        try:
            staged_df = overwrite_table(
                batch_df, staging_dir, *{MONTH}.intersection(batch_df.columns)
            )
            if check:
                check(staged_df)
        except BaseException:
            _delete_staging_dir(self.spark, staging_dir)
            raise
        return staged_df, staging_dir

    def _run(self, statement: str) -> DataFrame:
        return self.spark.sql(statement, args={"name": self.name})

    def _attach(self) -> bool:
        """Register the table from existing files if needed, and return whether it exists."""
        catalog = self.spark.catalog
        if catalog.tableExists(self.name):
            metadata_json = self._run(
                "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON"
            ).first()[0]
            location = unquote(json.loads(metadata_json).get("location", "/"))
            if resolve_path(self.spark, location)[1].toString() != self._location():
                raise ValueError(
                    f"{self.name} exists, but its files are not at {self.path}"
                )
            return True
        if not has_data_files(self.spark, self.path):
            return False
        if MONTH in catalog.createTable(self.name, self._location(), "parquet").columns:
            catalog.recoverPartitions(self.name)
        return True

    def _create(self, df: DataFrame) -> None:
        partition_cols = [MONTH] if MONTH in df.columns else None
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.saveAsTable(
            self.name, "parquet", "overwrite", partition_cols, path=self._location()
        )

    def _location(self) -> str:
        # The catalog would resolve a relative path against its own warehouse directory.
        return resolve_path(self.spark, self.path)[1].toString()


@dataclass(frozen=True)
class JdbcTable(WarehouseTable):
    """A JDBC table. Executors write to a staging table, which is published in one transaction.

    Spark's JDBC writer commits per task, so writing directly to the target could leave a partial
    batch or duplicate rows if an executor is lost. The staging table is created in the target's
    schema, so a load needs no privileges on other schemas.
    """

    spark: SparkSession
    name: str
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, self.name, properties=dict(self.properties)
        )

    def append(self, batch_df: DataFrame) -> None:
        self._load(batch_df, superseded=None)

    def replace(self, batch_df: DataFrame, check: Check | None = None) -> None:
        self._load(batch_df, "1 = 1", check)

    def replace_months(
        self, batch_df: DataFrame, months: Collection[str], check: Check | None = None
    ) -> None:
        months = validate_months(months)
        month_literals = ", ".join(f"'{month}'" for month in months)
        delete_predicate = f"{{{MONTH}}} IN ({month_literals})" if months else None
        self._load(batch_df.filter(in_months(months)), delete_predicate, check)

    def _load(
        self, batch_df: DataFrame, superseded: str | None, check: Check | None = None
    ) -> None:
        """Atomically delete the rows matching ``superseded`` and insert ``batch_df``.

        ``superseded`` is an optional SQL predicate with ``{column}`` placeholders.
        """
        self._write(batch_df.limit(0), self.name, "ignore")
        batch_df = self._fitted(batch_df, self.read())
        schema_prefix = re.fullmatch(r'(.*?)("[^"]*"|`[^`]*`|[^."`]*)', self.name)[1]
        n_rows = batch_df.count()
        staging_table = schema_prefix + unique_name("staging")
        self._write(batch_df.limit(0), staging_table, "error")
        try:
            self._write(batch_df, staging_table, "append")
            if check:
                check(
                    self.spark.read.jdbc(
                        self.url, staging_table, properties=dict(self.properties)
                    )
                )
            with self._transaction() as statement:
                quote = (
                    statement.getConnection().getMetaData().getIdentifierQuoteString()
                )
                quoted_columns = {
                    name.lower(): f"{quote}{name}{quote}" for name in batch_df.columns
                }
                if superseded:
                    condition = superseded.format_map(quoted_columns)
                    statement.execute(f"DELETE FROM {self.name} WHERE {condition}")
                columns = ", ".join(quoted_columns.values())
                n_inserted = statement.executeLargeUpdate(
                    f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
                )
                if n_inserted != n_rows:
                    raise RuntimeError(f"sent {n_rows} rows, but {n_inserted} arrived")
        finally:
            with self._transaction() as statement:
                statement.execute(f"DROP TABLE {staging_table}")

    def _write(self, df: DataFrame, table_name: str, mode: str) -> None:
        writer = df.write.option("numPartitions", self.max_connections)
        if MONTH in df.columns:
            # Several databases map Spark strings to CLOBs, which can't be compared.
            writer = writer.option("createTableColumnTypes", f"{MONTH} VARCHAR(7)")
        writer.jdbc(self.url, table_name, mode, dict(self.properties))

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    yield statement
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _delete_staging_dir(spark: SparkSession, staging_dir: str) -> None:
    """Delete the staging directory created by this load."""
    file_system, hadoop_path = resolve_path(spark, staging_dir)
    file_system.delete(hadoop_path, True)


def _column_types(df: DataFrame) -> list[tuple[str, str]]:
    return sorted((name.lower(), dtype) for name, dtype in df.dtypes)
