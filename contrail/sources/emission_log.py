"""Parse emission log text lines into typed records, keeping rejected lines apart.

A log line is split on ``;`` outside double quotes.  A line parses when it has
16 fields (or 17 with an empty last one, the old writer's trailing separator),
Distance reads as an integer and the three measures as doubles (``null`` is
allowed everywhere).  Empty lines and header lines are skipped; everything
else is a reject, never silently dropped.

The parser is made of built-in string and regex expressions, so a log of any
size is parsed in one narrow pass with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schemas import LOG_COLUMNS, LOG_COLUMN_NAMES
from contrail.settings import LOG_HEADER
from contrail.sinks.emission_log import LOG_WRITE_OPTIONS

# Java regular expressions of the line grammar.  Possessive quantifiers keep
# long fields from backtracking; ``\z`` anchors at the very end of the text
# (``$`` would also match before a final line break).
_QUOTED = '"(?:[^"]++|"")*+"'
_PLAIN = '[^;"]*+(?:"[^"]*+"[^;"]*+)*+'
_FIELD = f"(?:{_QUOTED}(?=;|\\z)|{_PLAIN})"
WELL_FORMED = f"^{_FIELD}(?:;{_FIELD})*+\\z"
FIELD_AT_START = f"(?<=^|;){_FIELD}"

INTEGER_TEXT = "^[+-]?[0-9]+\\z"
DOUBLE_TEXT = "^(?:[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?:NaN|Infinity))\\z"

_N = len(LOG_COLUMN_NAMES)
_DISTANCE = LOG_COLUMN_NAMES.index("distance_km")
_MEASURES = tuple(i for i, (_, t) in enumerate(LOG_COLUMNS) if t.typeName() == "double")


def _without_cr(line: Column) -> Column:
    """The line without one trailing carriage return (``\\z`` is the very end of the text)."""
    return F.regexp_replace(line, "\r\\z", "")


def _fields(text: Column) -> Column:
    """The raw fields of a line, quotes still on, or NULL when its quotes are malformed.

    A line without a double quote is always well formed and takes a plain
    split; only lines with quotes pay for the grammar check and the
    quote-aware extraction.
    """
    return (
        F.when(F.instr(text, '"') == 0, F.split(text, ";", -1))
        .when(text.rlike(WELL_FORMED), F.regexp_extract_all(text, F.lit(FIELD_AT_START), 0))
    )


def _unquote_null(f: Column) -> Column:
    """A raw field without its quotes (inner ``""`` read as ``"``), the text ``null`` as NULL."""
    inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    value = F.when(f.startswith('"') & f.rlike(f"^{_QUOTED}\\z"), inner).otherwise(f)
    return F.when(value == F.lit("null"), F.lit(None).cast("string")).otherwise(value)


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_kind`` (``skip``, ``record`` or ``reject``), ``_reason`` (why a line is rejected:
    ``unbalanced_quotes``, ``field_count`` or ``bad_number``) and the sixteen typed columns.

    Typed columns are meaningful only for records.  Each stage (the split,
    each unquoted field, the kind) is its own column, so the optimizer
    evaluates every expensive expression once per line.  Extra input columns
    pass through.
    """
    staged = lines.withColumn("_text", _without_cr(F.col(line_col)))
    staged = staged.withColumn("_raw", _fields(F.col("_text")))
    staged = staged.withColumns({
        "_n": F.size("_raw"),
        "_tail": F.get("_raw", _N),
        **{f"_v{i}": _unquote_null(F.get("_raw", i)) for i in range(_N)},
    })
    v = [F.col(f"_v{i}") for i in range(_N)]
    shape_ok = F.col("_raw").isNotNull() & (
        (F.col("_n") == _N) | ((F.col("_n") == _N + 1) & (F.col("_tail") == F.lit("")))
    )
    distance = v[_DISTANCE]
    numbers_ok = distance.isNull() | (distance.rlike(INTEGER_TEXT) & distance.try_cast("int").isNotNull())
    for i in _MEASURES:
        numbers_ok = numbers_ok & (v[i].isNull() | v[i].rlike(DOUBLE_TEXT))
    skipped = (F.col("_text") == F.lit("")) | (F.col("_text") == F.lit(LOG_HEADER))
    kind = (
        F.when(skipped, F.lit("skip"))
        .when(F.coalesce(shape_ok & numbers_ok, F.lit(False)), F.lit("record"))
        .otherwise(F.lit("reject"))
    )
    reason = (
        F.when(kind != F.lit("reject"), F.lit(None).cast("string"))
        .when(F.col("_raw").isNull(), F.lit("unbalanced_quotes"))
        .when(~shape_ok, F.lit("field_count"))
        .otherwise(F.lit("bad_number"))
    )
    staged = staged.withColumn("_kind", kind).withColumn("_reason", reason)
    typed = {name: F.col(f"_v{i}").try_cast(dtype) for i, (name, dtype) in enumerate(LOG_COLUMNS)}
    return staged.withColumns(typed).drop("_text", "_raw", "_n", "_tail", *[f"_v{i}" for i in range(_N)])


def rows_of_kind(classified: DataFrame, kind: str, columns: tuple[str, ...]) -> DataFrame:
    """The ``columns`` of the lines of one kind.

    A generator that yields zero or one row per line picks them, rather than
    a filter: a filter on the kind would be pushed below the parse and
    repeat it inside the predicate.
    """
    picked = F.when(F.col("_kind") == F.lit(kind), F.array(F.struct(*columns)))
    return classified.select(F.inline(picked))


def scan_emission_log(lines: DataFrame) -> DataFrame:
    """Typed records of the parseable lines, keyed by log_file and line_no.

    ``lines`` has columns log_file, line_no and line.
    """
    classified = classify_lines(lines.select("log_file", "line_no", "line"))
    return rows_of_kind(classified, "record", ("log_file", "line_no") + LOG_COLUMN_NAMES)


def log_line_records(lines: DataFrame, columns: tuple[str, ...] = LOG_COLUMN_NAMES) -> DataFrame:
    """Only the given columns of the parseable lines; the others are checked but not built."""
    return rows_of_kind(classify_lines(lines.select("line")), "record", columns)


def emission_log_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank, a header, nor a parseable record, copied unchanged."""
    classified = classify_lines(lines.select("log_file", "line_no", "line"))
    return rows_of_kind(classified, "reject", ("log_file", "line_no", "line"))


def read_log_records(spark: SparkSession, path: str) -> DataFrame:
    """The typed sixteen-column records of every log file that this library wrote under ``path``.

    A quoted field may hold line breaks.  The writer puts ``null`` for missing text and
    nothing for empty text, which the CSV reader would take for missing.
    """
    names = ", ".join(f"`{name}` string" for name in LOG_COLUMN_NAMES)
    written = spark.read.schema(names).options(**LOG_WRITE_OPTIONS | {"nullValue": ""}, multiLine=True).csv(path)
    texts = {name: F.when(F.col(name).isNull(), "").when(F.col(name) != "null", F.col(name)) for name in LOG_COLUMN_NAMES}
    return written.select(*[texts[name].try_cast(dtype).alias(name) for name, dtype in LOG_COLUMNS])


def emission_log_reject_reasons(lines: DataFrame) -> DataFrame:
    """Rejected lines counted by reason."""
    classified = classify_lines(lines.select("line"))
    rejected = rows_of_kind(classified, "reject", ("_reason",))
    return rejected.groupBy(F.col("_reason").alias("reason")).agg(F.count(F.lit(1)).alias("lines"))
