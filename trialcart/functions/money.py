"""Money stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and surrounding blanks.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def parse_money(text: Column) -> Column:
    """The amount a money text holds, or null when absent or unparsable."""
    return F.when(F.regexp_like(text, F.lit(DECIMAL_TEXT)), F.trim(text).try_cast("double"))


def is_bad_money(text: Column) -> Column:
    """1 when the text is present but not a decimal number, else 0."""
    return F.when(text.isNotNull() & ~F.regexp_like(text, F.lit(DECIMAL_TEXT)), 1).otherwise(0)
