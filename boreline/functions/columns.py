"""Column expressions shared by the operators.

All are built from Spark's built-in functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INF = float("inf")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: str | Column) -> Column:
    """NaN and infinite readings become NULL; every other value is kept."""
    c = col_of(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(None).cast("double")).otherwise(c)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; infinities are kept."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def nan_to_null_deep(c: Column, dtype: T.DataType) -> Column:
    """NaN to NULL in a value of any type, through structs and arrays."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(c)
    if isinstance(dtype, T.StructType):
        fields = [nan_to_null_deep(c.getField(f.name), f.dataType).alias(f.name)
                  for f in dtype.fields]
        return F.when(c.isNull(), F.lit(None).cast(dtype)).otherwise(F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: nan_to_null_deep(x, dtype.elementType))
    return c


def nan_count_deep(c: Column, dtype: T.DataType) -> Column:
    """Number of NaN doubles inside a value of any type, as a long."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(1)).otherwise(F.lit(0)).cast("long")
    if isinstance(dtype, T.StructType):
        parts = [nan_count_deep(c.getField(f.name), f.dataType) for f in dtype.fields]
        parts = [p for p in parts if p is not None]
        if not parts:
            return F.lit(0).cast("long")
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        return F.when(c.isNull(), F.lit(0).cast("long")).otherwise(total)
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.aggregate(c, F.lit(0).cast("long"),
                                      lambda acc, x: acc + nan_count_deep(x, dtype.elementType)),
                          F.lit(0).cast("long"))
    return F.lit(0).cast("long")


# Readings are summed as exact decimals: sums then do not depend on the order
# in which tasks add them, and a frame of zeros sums to exactly zero.
EXACT = "decimal(38,12)"
# Values from here on, such as 1e30 for "no data", do not fit a decimal sum and are summed apart.
LARGE = 1e20


def exact(c: str | Column) -> Column:
    return col_of(c).cast(EXACT)


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values from an exact decimal sum, as a double; large values are added to it."""
    c = col_of(c)
    n = F.count(c)
    usual = F.sum(F.when(F.abs(c) < LARGE, exact(c))).cast("double")
    large = F.sum(F.when(F.abs(c) >= LARGE, c))
    return F.when(n > 0, (F.coalesce(usual, F.lit(0.0)) + F.coalesce(large, F.lit(0.0))) / n)


def on_bottom(states: Iterable[float] = (1,), min_diff_press: float | None = None) -> Column:
    """Bit on bottom by rig-state codes: rsup = 1 and rsub in ``states``.

    With ``min_diff_press`` the differential pressure must also exceed it.
    NULL codes or pressure never qualify.
    """
    cond = (F.col("rsup") == 1) & F.col("rsub").isin([float(s) for s in states])
    if min_diff_press is not None:
        cond = cond & (F.col("diff_press") > F.lit(float(min_diff_press)))
    return F.coalesce(cond, F.lit(False))


def hours_per_bin(rop: str | Column, bin_size: float) -> Column:
    """Hours to drill one bin at a mean ROP: infinite at zero ROP, NULL without ROP."""
    rop = col_of(rop)
    return (F.when(rop.isNull(), F.lit(None).cast("double"))
            .when(rop == 0, F.lit(INF))
            .otherwise(F.lit(float(bin_size)) / rop))


def api_key10(c: str | Column) -> Column:
    """The first ten digits of an API number after dropping non-digits, else NULL."""
    digits = F.regexp_replace(col_of(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, 1, 10))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(col_of(end).cast("timestamp")) - F.unix_micros(col_of(start).cast("timestamp"))
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(
        -F.floor(-micros / 1_000_000)).cast("long")


def truncate_ntz(unit: str, c: str | Column) -> Column:
    """``date_trunc`` that keeps a zone-less timestamp zone-less."""
    return F.date_trunc(unit, col_of(c)).cast("timestamp_ntz")


def round_doubles(df, columns: Iterable[str], digits: int | None):
    """Round the named DOUBLE columns for reporting; ``digits=None`` keeps them."""
    if digits is None:
        return df
    cols = set(columns)
    return df.select(*[
        (F.when(F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(INF)), F.col(c))
         .otherwise(F.round(F.col(c), digits)).alias(c)) if c in cols else F.col(c)
        for c in df.columns
    ])
