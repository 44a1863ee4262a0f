"""Column expressions used across the operators."""

from aeolis.functions.codes import CORE_CODE_PATTERN, extract_code
from aeolis.functions.instants import (
    SLOT_MINUTES,
    SLOTS_PER_DAY,
    date_parts,
    expected_slots,
    file_month_label,
    month_label,
    parse_bound,
    parse_instant,
    time_key,
)
from aeolis.functions.measures import energy_mwh, nan_as_null_columns, nan_to_null, percent, raw_percent
from aeolis.functions.names import fold_name, fold_text

__all__ = [
    "CORE_CODE_PATTERN", "SLOT_MINUTES", "SLOTS_PER_DAY", "date_parts", "energy_mwh",
    "expected_slots", "extract_code", "file_month_label", "fold_name", "fold_text",
    "month_label", "nan_as_null_columns", "nan_to_null", "parse_bound", "parse_instant",
    "percent", "raw_percent", "time_key",
]
