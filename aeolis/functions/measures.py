"""Numeric helpers: missing values, percentages and energy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from aeolis.functions.columns import as_column

SLOT_HOURS = 0.5


def nan_to_null(c) -> Column:
    """NaN becomes null; other values, and null, pass through."""
    col = as_column(c)
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def nan_as_null_columns(df):
    """Replace NaN by null in every floating-point column of ``df``."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            out.append(nan_to_null(f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def percent(part, whole, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half-to-even; null when ``whole`` is 0."""
    raw = F.try_divide(as_column(part).cast("double") * F.lit(100.0), as_column(whole).cast("double"))
    return F.bround(raw, digits)


def raw_percent(part, whole) -> Column:
    """Unrounded ``100 * part / whole``; null when ``whole`` is 0."""
    return F.try_divide(as_column(part).cast("double") * F.lit(100.0), as_column(whole).cast("double"))


def energy_mwh(power_mw, hours: float = SLOT_HOURS) -> Column:
    """Energy of one slot: power in MW times the slot length in hours."""
    return as_column(power_mw) * F.lit(hours)
