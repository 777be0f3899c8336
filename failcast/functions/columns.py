"""Column expressions: missing values, row-wise reductions and safe ratios.

All of these are native Catalyst expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A floating value with NaN read as missing (NULL)."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def fail_code(c: str | Column) -> Column:
    """Boolean failure flag as 0/1, NULL kept."""
    return col_(c).cast("int")


def present_count(cols: Sequence[str | Column]) -> Column:
    """How many of ``cols`` are non-NULL on the row."""
    return reduce(lambda a, b: a + b,
                  [F.when(col_(c).isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cols],
                  F.lit(0))


def row_sum(cols: Sequence[str | Column]) -> Column:
    """Sum of the present values, left to right; 0.0 when all are missing."""
    return reduce(lambda a, b: a + b, [F.coalesce(col_(c), F.lit(0.0)) for c in cols],
                  F.lit(0.0))


def row_max(cols: Sequence[str | Column]) -> Column:
    """Largest present value; NULL when none is present (NULL array elements are skipped)."""
    return F.array_max(F.array(*[col_(c).cast("double") for c in cols]))


def row_std_pop(cols: Sequence[str | Column], n: Column | None = None,
                mean: Column | None = None) -> Column:
    """Population standard deviation of the present values (two-pass: mean, then squares).

    0 for one value, NULL for none.  ``n`` and ``mean`` may be given as columns
    computed earlier, to avoid repeating them inside every squared term.
    """
    n = present_count(cols) if n is None else n
    mean = row_sum(cols) / n if mean is None else mean
    squares = reduce(lambda a, b: a + b,
                     [F.coalesce((col_(c) - mean) * (col_(c) - mean), F.lit(0.0)) for c in cols],
                     F.lit(0.0))
    return F.when(n > 0, F.sqrt(squares / n))


def true_count(cols: Sequence[str | Column]) -> Column:
    """Number of true booleans on the row, as int; 0 for an empty list."""
    return reduce(lambda a, b: a + b,
                  [F.coalesce(col_(c).cast("int"), F.lit(0)) for c in cols], F.lit(0))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def normalize_site(c: str | Column) -> Column:
    """Site code without surrounding white space, upper-cased, with '_' read as '-'."""
    return F.translate(F.upper(F.regexp_replace(col_(c), r"^\s+|\s+$", "")), "_", "-")
