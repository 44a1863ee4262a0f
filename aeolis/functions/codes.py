"""Plant codes.

A raw plant code such as ``EOL.BA.012345-6.01`` embeds the registry's core code
``012345-6``: six ASCII digits, a hyphen and one digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeolis.functions.columns import as_column

# Core plant code: six digits, a hyphen, one digit, anywhere in the text.
CORE_CODE_PATTERN = "[0-9]{6}-[0-9]"


def extract_code(raw) -> Column:
    """First core code found anywhere in ``raw``; null when there is none."""
    return F.regexp_substr(as_column(raw), F.lit(CORE_CODE_PATTERN))
