"""Emission log lines: rendering, parsing, rejects and the file round trip."""

import pytest
from pyspark.sql import functions as F

from contrail.operators import to_log_lines
from contrail.schemas import LOG_COLUMN_NAMES, LOG_SCHEMA
from contrail.settings import LOG_HEADER
from contrail.sinks.emission_log import write_emission_log
from contrail.sources.emission_log import classify_lines, emission_log_rejects, read_log_records, scan_emission_log

# Invented records, including text that needs quoting and missing values.
RECORDS = [
    ("EXA101", "Example Air", "EXA", "Spain", "LEMD", "LEBL", 482, "A320", "Airbus", "2", "2010", "ES", "ES",
     0.03256775, 4.689756, 144.0),
    ("EXA102", None, None, "Spain", "LEMD", "ZZZZ", 0, "A320", "Airbus", "2", "2010", None, None, 0.0, 0.0, 0.0),
    ("TLC1", "Trans Air; Charter", "TLC", "Vedar", "QAAA", "QBBB", 7000, "B744", 'Say "hi"', "4", "1999",
     "QA", "QB", 0.0005, 1e-7, 320.0),
    ("", " padded ", "O'T", "Ráporstan", "Q1", "", 1, "x", "y", "z", "w", "v", "u", 1.5e20, 0.1 + 0.2, 8.0),
]


def _lines(spark, lines):
    return spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)], "log_file string, line_no int, line string")


def test_render_then_parse_gives_the_records_back(spark):
    records = spark.createDataFrame(RECORDS, LOG_SCHEMA)
    lines = [r.line for r in to_log_lines(records).collect()]
    assert lines[1] == "EXA102;null;null;Spain;LEMD;ZZZZ;0;A320;Airbus;2;2010;null;null;0.0;0.0;0.0"
    assert '"Trans Air; Charter"' in lines[2] and '"Say ""hi"""' in lines[2]
    assert not any(l.endswith(";") for l in lines)
    parsed = scan_emission_log(_lines(spark, lines)).select(*LOG_COLUMN_NAMES).collect()
    assert [tuple(r) for r in parsed] == [tuple(r) for r in records.collect()]


def test_line_kinds(spark):
    good = "A;B;C;D;QAAA;QBBB;12;T;M;2;2001;QA;QB;0.5;10.0;20.0"
    lines = [
        LOG_HEADER,
        "",
        "\r",
        good,
        good + "\r",
        "A;B;C;D;QAAA;null;0;T;M;2;2001;null;null;0.0;0.0;0.0;",       # old trailing separator
        'A;"B; C";C;D;QAAA;QBBB;12;T;M;2;2001;QA;QB;0.5;10.0;20.0',       # quoted separator
        "A;B; C;C;D;QAAA;QBBB;12;T;M;2;2001;QA;QB;0.5;10.0;20.0",         # unquoted separator: 17 fields
        "A;B; C;C;D;QAAA;null;0;T;M;2;2001;null;null;0.0;0.0;0.0;",       # 18 fields
        "A;B;C;D;QAAA;QBBB;12;T;M;2;2001;QA;QB;0.5;10.0;20.0;x",          # 17, last not empty
        "A;B;C;D;QAAA;QBBB;12;T;M;2;20",                                   # truncated
        "A;B;C;D;QAAA;QBBB;twelve;T;M;2;2001;QA;QB;0.5;10.0;20.0",        # bad distance
        "A;B;C;D;QAAA;QBBB;12;T;M;2;2001;QA;QB;0.5;1.;2e",                # bad measure
        'A;"B;C;D;QAAA;QBBB;12;T;M;2;2001;QA;QB;0.5;10.0;20.0',           # unclosed quote
        "A;B;C;D;QAAA;QBBB;null;T;M;2;2001;QA;QB;null;null;null",          # nulls allowed
    ]
    kinds = [r._kind for r in classify_lines(_lines(spark, lines)).orderBy("line_no").collect()]
    assert kinds == [
        "skip", "skip", "skip", "record", "record", "record", "record",
        "reject", "reject", "reject", "reject", "reject", "reject", "reject", "record",
    ]
    rejects = emission_log_rejects(_lines(spark, lines)).collect()
    assert sorted(r.line_no for r in rejects) == [8, 9, 10, 11, 12, 13, 14]
    assert rejects[0].line == lines[rejects[0].line_no - 1]
    records = {r.line_no: r for r in scan_emission_log(_lines(spark, lines)).collect()}
    assert records[7].operated_by == "B; C"
    assert records[5].flight_seats == 20.0
    assert records[6].to_airport is None and records[6].distance_km == 0


def test_partition_law_on_odd_table(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/emission_log_lines.parquet")
    kinds = classify_lines(lines).groupBy("_kind").count().collect()
    assert sum(r["count"] for r in kinds) == lines.count()


def test_file_round_trip(spark, tmp_path):
    records = spark.createDataFrame(RECORDS, LOG_SCHEMA).repartition(3)
    path = str(tmp_path / "log")
    write_emission_log(records, path)
    back = read_log_records(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, records.collect()), key=str)
    files = [p for p in (tmp_path / "log").iterdir() if p.name.startswith("part-")]
    for f in files:
        assert f.read_text().splitlines()[0] == LOG_HEADER
    with pytest.raises(Exception):
        write_emission_log(records, path)


def test_field_count_law(spark):
    records = spark.createDataFrame(RECORDS, LOG_SCHEMA)
    lines = to_log_lines(records)
    # split on separators outside quotes
    fields = lines.select(F.size(F.regexp_extract_all("line", F.lit('(?<=^|;)(?:"(?:[^"]|"")*"|[^;"]*)'), 0)).alias("n"))
    assert {r.n for r in fields.collect()} == {16}


def test_line_breaks_and_empty_text_survive_the_log_file(spark, tmp_path):
    # Invented records whose texts hold line breaks, quotes and edge spaces.
    odd = [("a\nb", "c\rd", "", "e\r\nf", " g ", '"', 1, ";", "h;\n", "\n", "i", None, "", 0.5, 1.0, 2.0), *RECORDS]
    records = spark.createDataFrame(odd, LOG_SCHEMA)
    write_emission_log(records, str(tmp_path / "log"))
    found = read_log_records(spark, str(tmp_path / "log"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, odd))


def test_quotes_inside_plain_fields(spark):
    lines = ['A;Air "X" Lines;C;D;QAAA;QBBB;12;T;M;2;2001;QA;QB;0.5;10.0;20.0',
             'A;Air "X;Y" Lines;C;D;QAAA;QBBB;12;"T";M;2;2001;QA;QB;0.5;10.0;20.0;',
             'A;Air "X Lines;C;D;QAAA;QBBB;12;T;M;2;2001;QA;QB;0.5;10.0;20.0']
    parsed = scan_emission_log(_lines(spark, lines)).orderBy("line_no").collect()
    assert [(r.line_no, r.operated_by, r.aircraft_type) for r in parsed] == [(1, 'Air "X" Lines', "T"), (2, 'Air "X;Y" Lines', "T")]
