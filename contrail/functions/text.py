"""Text expressions: null markers, control-character trimming, airport codes, log fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what the JVM's String.trim removes.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# The text that stands for a missing value on the wire and in the log.
NULL_TEXT = "null"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_null(c) -> Column:
    """The value, or SQL NULL when it is exactly the text ``null`` (case-sensitive, untrimmed)."""
    c = _col(c)
    return F.when(c == F.lit(NULL_TEXT), F.lit(None).cast("string")).otherwise(c)


def strip_control(c) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020 (not U+00A0)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def airport_code(c, width: int = 4) -> Column:
    """The first ``width`` characters of the stripped text; shorter text stays whole."""
    return F.substring(strip_control(c), 1, width)


def digits_only_int(c) -> Column:
    """An integer when the text is made only of ASCII decimal digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]+\\z"), c.try_cast("int"))


def log_field(c) -> Column:
    """Render one value as an emission log field.

    NULL becomes ``null``; text holding ``;``, a double quote or a line break is
    enclosed in double quotes with inner quotes doubled; numbers use Spark's
    round-trip decimal text.
    """
    text = _col(c).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(text.isNull(), F.lit(NULL_TEXT))
        .when(text.rlike('[;"\\r\\n]'), quoted)
        .otherwise(text)
    )


def time_from_millis(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp; NULL outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(millis.between(-62135596800000, 253402300799999), millis))
