"""Render emission records as semicolon log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import log_field
from contrail.schemas import LOG_COLUMN_NAMES


def log_line() -> Column:
    """One ``;`` line of the sixteen log fields: ``null`` for NULL, quoting where needed, no trailing separator."""
    return F.concat_ws(";", *[log_field(c) for c in LOG_COLUMN_NAMES])


def to_log_lines(records: DataFrame) -> DataFrame:
    """One ``line`` per emission record."""
    return records.select(log_line().alias("line"))
