"""Label formatting for breakdown counts and packed indicator values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_text(c: Column) -> Column:
    """Value as text: strings unchanged, integers plainly, doubles as shortest text
    with at least one decimal (181.0). Null stays null."""
    return c.cast("string")


def packed_pair(label: Column, count: Column) -> Column:
    """``label:count``, or the bare count for a null label."""
    return F.when(label.isNull(), count.cast("string")).otherwise(F.concat(label, F.lit(":"), count.cast("string")))
