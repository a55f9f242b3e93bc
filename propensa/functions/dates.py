"""Date parsing that rejects what the warehouse would reject."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SHARD_DATE_PATTERN = r"^[0-9]{8}\z"


def strict_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` with zero padding and a real calendar day, else NULL."""
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")
    return F.when(text.rlike(ISO_DATE_PATTERN) & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed)


def loose_iso_date(text: Column) -> Column:
    """Year-month-day with or without zero padding (``2024-6-9``), else NULL."""
    parts = F.split(text, "-", -1)
    padded = F.concat_ws(
        "-",
        parts.getItem(0),
        F.lpad(parts.getItem(1), 2, "0"),
        F.lpad(parts.getItem(2), 2, "0"),
    )
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), strict_iso_date(padded))


def shard_date(text: Column) -> Column:
    """Session shard day ``yyyyMMdd`` as a date."""
    return F.when(text.rlike(SHARD_DATE_PATTERN), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"))


def shard_text(day) -> str:
    """A date as the ``yyyyMMdd`` shard text, for filters that reach the scan."""
    return day.strftime("%Y%m%d")
