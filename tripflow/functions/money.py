"""Exact sums, means and ratios with half-up rounding to two decimals.

Summing doubles drifts: the same revenue added up per weekday and overall can
differ by cents. Report measures are therefore taken to four decimals, held
as whole numbers of 1/10000 units (``bigint``), summed exactly as integers,
and only the final figure is rounded half away from zero to two decimals and
returned as a double. NULL, NaN, infinities and values beyond
``decimal(18,4)`` are skipped by the sums and counts.

"Taken to four decimals" means half away from zero on the value's shortest
decimal form, which is what Spark's double-to-decimal cast does; the cast
builds a ``BigDecimal`` from text for every value. :func:`units` computes the
same result with plain double arithmetic, which Spark compiles into the
scan's generated code, and takes the cast only for the rare value that sits
within a billionth of a unit of a rounding tie, where double arithmetic could
land on the wrong side. The result is identical to the cast for every input;
only the cost differs.

Means and percentages are rounded with integer arithmetic on the exact
numerator and denominator, so no intermediate scale can shift a value that
sits just below a half-cent boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(18,4)"
WIDE_TYPE = "decimal(38,4)"
UNITS_PER_DOLLAR = 10_000

# Relative and absolute width of the band around a rounding tie where double
# arithmetic is not trusted; far wider than the error of one multiplication.
_TIE_BAND = "1E-9"


def _col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round2(col: str | Column) -> Column:
    """Round half away from zero to two decimals on the value's shortest decimal form.

    1.005 becomes 1.01 (the double closest to 1.005 is a little below it, but
    its shortest form is 1.005). This is Spark's own ``round``; it reads its
    input once, so it stays small when Catalyst substitutes nested features
    into a pushed-down filter.
    """
    return F.round(_col(col), 2)


def _name(col: str) -> str:
    return col if col.startswith("(") else f"`{col}`"


def units(col: str) -> Column:
    """The value of column ``col`` taken to four decimals, as a bigint count of 1/10000 units.

    NULL for NULL, NaN, infinity or a value outside ``decimal(18,4)``. Equal
    to ``try_cast(x as decimal(18,4))`` scaled by 10000: the double route is
    taken only where the scaled value is at least a billionth (relative) away
    from a rounding tie, which is far beyond the error of one multiplication.
    Written as one SQL expression so that building it costs one call into
    the JVM.
    """
    x = _name(col)
    y = f"({x} * 10000D)"
    a = f"abs({y})"
    return F.expr(
        f"CASE WHEN {a} < 1E15D AND abs({a} - floor({a}) - 0.5D) >= {a} * {_TIE_BAND}D + {_TIE_BAND}D "
        f"THEN CAST(signum({y}) * floor({a} + 0.5D) AS BIGINT) "
        f"ELSE CAST(try_cast({x} AS {EXACT_TYPE}) * {UNITS_PER_DOLLAR} AS BIGINT) END"
    )


#: Values from this many dollars on are added up in two parts, each a bigint: units below and above PART.
LARGE, PART = "1E6D", 10**15


def low_units(col: str) -> Column:
    """As :func:`units`, but of a value of LARGE or more only what is below PART; NULL for NULL, NaN or infinity."""
    return F.when(F.expr(f"abs({_name(col)}) < {LARGE}"), units(col)).when(_is_large(col), F.expr(f"CAST({_wide(col)} % {PART} AS BIGINT)"))


def high_units(col: str) -> Column:
    """How many times PART the units of a value hold: 0 but for values of LARGE or more."""
    return F.when(_is_large(col), F.expr(f"{_wide(col)} div {PART}")).otherwise(0)


def joined_units(low: Column, high: Column) -> Column:
    """Sums of :func:`low_units` and :func:`high_units` as one ``decimal(38,0)``."""
    return (low.cast("decimal(38,0)") + high.cast("decimal(19,0)") * F.lit(PART).cast("decimal(16,0)")).cast("decimal(38,0)")


def _is_large(col: str) -> Column:
    return F.expr(f"abs({_name(col)}) >= {LARGE} AND abs({_name(col)}) < double('infinity')")


def _wide(col: str) -> str:
    return f"CAST(CAST({_name(col)} AS {WIDE_TYPE}) * {UNITS_PER_DOLLAR} AS DECIMAL(38,0))"


def exact(col: str | Column) -> Column:
    """The value taken to four decimals as ``decimal(18,4)`` (the slow, reference form)."""
    return _col(col).try_cast(EXACT_TYPE)


def ratio2(num: str, den: str, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to two decimals, as a double.

    ``num`` and ``den`` name exact (integral or decimal) columns, or are
    parenthesised SQL expressions. The rounding is done on integers:
    ``floor((200 * |scale * num| + |den|) / (2 * |den|))`` hundredths. NULL
    when the denominator is 0 or NULL.
    """
    n, d = _name(num), _name(den)
    wide_d = f"abs(nullif(CAST({d} AS {WIDE_TYPE}), 0))"
    wide_n = f"abs(CAST({n} AS {WIDE_TYPE})) * {scale * 200}"
    return F.expr(
        f"CAST(signum({n}) * signum({d}) * div({wide_n} + {wide_d}, {wide_d} * 2) / 100.0D AS DOUBLE)"
    )


def total2(unit_sum: str) -> Column:
    """A sum of 1/10000 units (column ``unit_sum``) in dollars, rounded half away from zero."""
    return ratio2(unit_sum, f"({UNITS_PER_DOLLAR})")


def mean2(unit_sum: str, count: str) -> Column:
    """The exact mean of values summed in 1/10000 units, rounded; NULL for no values."""
    return ratio2(unit_sum, f"({_name(count)} * {UNITS_PER_DOLLAR})")
