"""General helpers for column expressions."""

from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, passing an existing `Column` through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def with_pushdown_barrier(**columns: Column) -> Column:
    """Project expensive columns so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which parses
    the same text several times. It does not push filters into a generator, so the columns are
    wrapped in a single-row generator.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def decimal_product(*factors: Column | int) -> Column:
    """Multiply integers as decimal(38,0), since multiplying corpus counts can overflow a long."""
    return reduce(mul, (F.lit(factor).cast("decimal(38,0)") for factor in factors))


def rounded_sort_key(value: ColumnOrName, decimals: int) -> Column:
    """Return a sort key rounded to `decimals` places, so floating-point error cannot break ties."""
    return F.rint(as_column(value) * 10**decimals)


def digest(text: ColumnOrName) -> Column:
    """Return the binary SHA-256 hash of the text: a compact ID that is stable across retries."""
    return F.unhex(F.sha2(text, 256))
