"""Size-checked broadcast of lookup tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.settings import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS

# Bytes of one value of each fixed-width type.
_FIXED_WIDTH = (
    ((T.BooleanType, T.ByteType), 1),
    ((T.ShortType,), 2),
    ((T.IntegerType, T.FloatType, T.DateType), 4),
    ((T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType), 8),
    ((T.DecimalType,), 16),
)


def _field_bytes(field: T.StructField) -> Column:
    """Bytes one value of the field takes: its length for text and binary, its width for
    fixed-width types, the length of its JSON text for nested values."""
    dtype = field.dataType
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
    for types, width in _FIXED_WIDTH:
        if isinstance(dtype, types):
            return F.lit(width)
    return F.coalesce(F.octet_length(F.to_json(F.struct(F.col(field.name)))), F.lit(0))


def measure(lookup: DataFrame) -> tuple[int, int]:
    """Rows and data bytes of ``lookup``, measured in one aggregate pass."""
    row_bytes = sum((_field_bytes(f) for f in lookup.schema.fields), F.lit(0))
    rows, data_bytes = lookup.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes), F.lit(0))).first()
    return int(rows), int(data_bytes)


def bounded_broadcast(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Mark ``lookup`` for a broadcast hash join when it is measured to fit both bounds.

    Rows and bytes are counted, not estimated.  A larger lookup is returned
    unmarked, so Spark falls back to a shuffled join, where adaptive execution
    splits hot keys of the fact side.
    """
    rows, data_bytes = measure(lookup)
    if rows <= max_rows and data_bytes <= max_bytes:
        return F.broadcast(lookup)
    return lookup


def bounded_broadcasts(
    lookups: list[DataFrame], max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES
) -> list[DataFrame]:
    """:func:`bounded_broadcast` for several lookups, measured by concurrent jobs."""
    with ThreadPoolExecutor(max_workers=max(1, len(lookups))) as pool:
        return list(pool.map(lambda df: bounded_broadcast(df, max_rows, max_bytes), lookups))
