"""The semicolon emission log: CSV files with the sixteen-name header, written by batch or stream.

Missing text is written ``null``; a field holding ``;``, a double quote or a
line break is quoted with inner quotes doubled; there is no trailing
separator and no end marker.  Streams commit each micro-batch whole through
the file sink's log, so readers never see a partial batch and a restart
neither loses nor repeats lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from contrail.schemas import LOG_COLUMN_NAMES
from contrail.settings import LOG_HEADER_NAMES

LOG_WRITE_OPTIONS = {
    "sep": ";",
    "header": "true",
    "nullValue": "null",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _with_header_names(records: DataFrame) -> DataFrame:
    return records.select(*[records[c].alias(h) for c, h in zip(LOG_COLUMN_NAMES, LOG_HEADER_NAMES)])


def write_emission_log(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write emission records as ``;`` CSV log files with a header line in every file."""
    _with_header_names(records).write.mode(mode).options(**LOG_WRITE_OPTIONS).csv(path)


def start_emission_log_stream(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream of emission records to the log at ``path``, checkpointed at ``checkpoint``.

    ``trigger`` holds DataStreamWriter.trigger keyword arguments, for example
    ``{"processingTime": "95 seconds"}`` or ``{"availableNow": True}``.
    """
    writer = (
        _with_header_names(records).writeStream.outputMode("append")
        .format("csv").options(**LOG_WRITE_OPTIONS)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(path)
