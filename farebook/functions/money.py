"""Currency helpers that sum integer cents, so totals don't depend on row order or partitioning.

Cents are 64-bit integers, which are much faster to sum than decimals and hold up to 9e16 dollars.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from farebook.functions.numbers import ColumnOrName, as_column

# Only amounts near a half cent, such as 1.005, need the slower decimal path to round correctly.
_CENTS_SQL = """
CASE WHEN abs({amount} * 100D - rint({amount} * 100D)) < 0.25D
     THEN try_cast(rint({amount} * 100D) AS BIGINT)
     ELSE CAST(try_cast({amount} AS DECIMAL(18, 2)) * 100 AS BIGINT)
END
"""


def cents(amount_col: str) -> Column:
    """Convert dollars to integer cents, rounding half away from zero; null if not finite."""
    return F.expr(_CENTS_SQL.format(amount="`" + amount_col.replace("`", "``") + "`"))


def register_cents_function(spark: SparkSession) -> None:
    """Register ``cents(amount)`` as a temporary SQL function, which Spark inlines."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION cents(amount DOUBLE) RETURNS BIGINT "
        f"RETURN {_CENTS_SQL.format(amount='amount')}"
    )


def to_dollars(amount_cents: ColumnOrName) -> Column:
    """Convert cents to dollars. Apply this only after all sums are computed."""
    return as_column(amount_cents) / 100.0


def to_dollars_or_zero(amount_cents: ColumnOrName) -> Column:
    """Like :func:`to_dollars`, but coalesce null to zero for reporting empty sums."""
    return to_dollars(F.coalesce(amount_cents, F.lit(0)))


def sum_cents(amount_col: str, where: Column | None = None) -> Column:
    """Sum the finite amounts in cents, returning null if there are none."""
    return F.sum(
        cents(amount_col) if where is None else F.when(where, cents(amount_col))
    )


def sum_dollars(amount_col: str, where: Column | None = None) -> Column:
    """Aggregate with :func:`sum_cents` and convert the total to dollars."""
    return to_dollars(sum_cents(amount_col, where))
