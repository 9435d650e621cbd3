"""Validate and parse trips delivered as CSV files, each with its own header.

The input has one row per line: ``file_name``, ``line_no``, ``line_text`` and ``file_month``.
Each header is parsed once and joined to its file's lines, so a large file can span multiple tasks.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.operators.clean import clean_trips
from farebook.operators.joins import join_summary
from farebook.operators.shape import report
from farebook.schema import (
    CLEAN_TRIP_SCHEMA,
    DROPOFF,
    MONTH,
    PICKUP,
    REQUIRED_COLUMNS,
    to_ddl,
)
from farebook.sources.months import replace_months
from farebook.sources.parquet import Shape
from farebook.sources.paths import require_disjoint_paths

CSV_TRIP_SCHEMA = to_ddl(
    {"file_name": "string", "line_no": "bigint"} | CLEAN_TRIP_SCHEMA | {MONTH: "string"}
)

LINE_KINDS = ("blank", "header", "malformed", "good")

# The only accepted formats. Spark's casts alone would also accept "1e3", "NaN" or a bare date.
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

_TRIM_CHARS = " \r"


def validate_files(lines: DataFrame) -> DataFrame:
    """Check each file's header for the required columns and count its lines by kind."""
    kind_counts = [
        F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in LINE_KINDS
    ]
    return (
        _classify_lines(lines)
        .groupBy("file_name", "accepted", "missing_columns")
        .agg(F.count("kind").alias("n_lines"), *kind_counts)
    )


def import_csv(
    lines: DataFrame, target: str, quarantine_path: str, months: Collection[str]
) -> dict[str, Shape]:
    """Overwrite ``months`` in ``target`` with cleaned trips from the valid lines of accepted files.

    Malformed numbers and timestamps become null without dropping the row. All other lines, except
    the header of an accepted file, go to ``quarantine_path`` with their text and a ``reason``.
    """
    require_disjoint_paths(lines.sparkSession, target, quarantine_path)
    classified = _classify_lines(lines)
    lineage_columns = ["file_name", "line_no", MONTH]

    split_lines = classified.filter(
        F.col("accepted") & (F.col("kind") == "good")
    ).select(*lineage_columns, "positions", F.split("line_text", ",").alias("fields"))
    string_fields = split_lines.select(
        *lineage_columns,
        *[
            _trim_padding(F.element_at("fields", F.col("positions")[index])).alias(name)
            for index, name in enumerate(REQUIRED_COLUMNS)
        ],
    )
    raw = string_fields.withColumns(
        {name: _null_if_malformed(name) for name in REQUIRED_COLUMNS}
    )

    reason = F.when(~F.col("accepted"), "refused_file").otherwise(F.col("kind"))
    labelled = classified.select(*lineage_columns, "line_text", reason.alias("reason"))
    return report(
        transformed=replace_months(
            clean_trips(raw, keep=lineage_columns), target, months
        ),
        quarantined=replace_months(
            labelled.filter(F.col("reason") != "good"), quarantine_path, months
        ),
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the text, field count, required column positions and missing columns per header."""
    lower_case = "abcdefghijklmnopqrstuvwxyz"
    column_names = F.transform(
        F.split(F.translate("line_text", lower_case.upper(), lower_case), ","),
        _trim_padding,
    )
    required = F.lit(list(REQUIRED_COLUMNS))
    positions = F.transform(
        required, lambda name: F.array_position("names", name).cast("int")
    )
    return (
        lines.filter((F.col("line_no") == 1) & F.col("line_text").isNotNull())
        .withColumn("names", column_names)
        .select(
            "file_name",
            F.col("line_text").alias("header"),
            F.size("names").alias("n_fields"),
            positions.alias("positions"),
            F.array_join(F.array_except(required, "names"), ",").alias(
                "missing_columns"
            ),
        )
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Join each line to its file's header and add its ``kind``, which is null for line 1."""
    text = F.col("line_text")
    n_fields = 1 + F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    kind = (
        F.when(F.col("line_no") <= 1, None)
        .when(text.isNull() | (_trim_padding(text) == ""), "blank")
        .when(text == F.col("header"), "header")
        .when(n_fields == F.col("n_fields"), "good")
        .otherwise("malformed")
    )
    missing_columns = F.coalesce("missing_columns", F.lit(",".join(REQUIRED_COLUMNS)))
    return join_summary(
        lines, _parse_headers(lines), ["file_name"], "left"
    ).withColumns(
        {
            "kind": kind,
            "missing_columns": missing_columns,
            "accepted": missing_columns == "",
        }
    )


def _trim_padding(text: Column) -> Column:
    return F.btrim(text, F.lit(_TRIM_CHARS))


def _null_if_malformed(name: str) -> Column:
    return F.when(
        F.col(name).rlike(
            _TIMESTAMP_PATTERN if name in (PICKUP, DROPOFF) else _NUMBER_PATTERN
        ),
        F.col(name),
    )
