"""Snapshot splitting and legacy archive recovery, checked against a plain Python reading."""

import json

from contrail.sources.snapshots import (
    archive_records,
    explode_snapshots,
    read_snapshots,
    records_of,
    split_archives,
    split_snapshots,
    unreadable_of,
)

# Invented snapshot bodies.
BODIES = [
    (1, '{"src":1,"acList":[{"Id":1,"From":"LEMD","Cos":[1.5,2],"X":null,"Y":"null"},{"Id":2,"Op":"a}b,\\"c"}],"stm":1}'),
    (2, '{"acList":[]}'),
    (3, '{"data":{"acList":[{"Id":3}]}}'),
    (4, '{"error":"rate limited"}'),
    (5, '{"acList":[{"Id":5},{"Id":6'),
    (6, '{"src":1,"acList":[{"Id":1,"From":"LEMD","Cos":[1.5,2],"X":null,"Y":"null"},{"Id":2,"Op":"a}b,\\"c"}],"stm":1}'),
]


def test_explode(spark):
    df = spark.createDataFrame(BODIES, "snapshot_id long, body string")
    rows = sorted((r.snapshot_id, r.seq, json.loads(r.record)) for r in explode_snapshots(df).collect())
    expected = []
    for sid, body in BODIES:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        for i, el in enumerate(doc.get("acList") or []):
            expected.append((sid, i, el))
    assert rows == sorted(expected)


def _python_recovery(content):
    """Complete top-level objects of a comma-joined run, read with the standard JSON decoder."""
    decoder = json.JSONDecoder()
    pos, out = 0, []
    while True:
        while pos < len(content) and content[pos] in ", \n\r\t":
            pos += 1
        if pos >= len(content):
            return out
        try:
            obj, pos = decoder.raw_decode(content, pos)
        except ValueError:
            return out
        out.append(obj)


def test_legacy_recovery_matches_python_reading(spark, data_root):
    for folder in ("sf0.001", "sf0.01", "odd"):
        archives = spark.read.parquet(f"{data_root}/{folder}/legacy_archives.parquet")
        got = {}
        for r in archive_records(split_archives(archives.select("archive_file", "content"))).collect():
            got.setdefault(r.archive_file, []).append((r.seq, json.loads(r.record)))
        for a in archives.collect():
            expected = list(enumerate(_python_recovery(a.content)))
            assert sorted(got.get(a.archive_file, []), key=lambda t: t[0]) == expected


def test_legacy_recovery_edges(spark):
    content = '{"Id":1,"Op":"a},{b","Q":"\\"x\\""},{"Id":2,"Cos":[1,2],"N":{"k":"v"}},{"Id":3,"Call":"AB'
    df = spark.createDataFrame([("flights_1.json", content)], "archive_file string, content string")
    rows = [(r.seq, json.loads(r.record)) for r in archive_records(split_archives(df)).orderBy("seq").collect()]
    assert rows == list(enumerate(_python_recovery(content)))
    assert len(rows) == 2
    cut = split_archives(df).first()
    assert len(cut.records) == 2 and cut.cut_off


def test_read_snapshot_files(spark, tmp_path):
    folder = tmp_path / "snapshots"
    folder.mkdir()
    for sid, body in BODIES[:2]:
        (folder / f"snapshot_{sid}.json").write_text(body)
    docs = {r.snapshot_id: r.body for r in read_snapshots(spark, str(folder)).collect()}
    assert docs == {sid: body for sid, body in BODIES[:2]}
    assert explode_snapshots(read_snapshots(spark, str(folder))).count() == 2


def test_legacy_recovery_keeps_deeply_nested_objects_whole(spark):
    # Invented records with objects nested three levels deep.
    content = '{"Id":1,"A":{"B":{"C":{"D":"}"}}}},{"Id":2,"L":[{"x":{"y":1}}]},{"Id":3,"A":{"B":'
    df = spark.createDataFrame([("flights_2.json", content)], "archive_file string, content string")
    rows = [(r.seq, json.loads(r.record)) for r in archive_records(split_archives(df)).orderBy("seq").collect()]
    assert rows == list(enumerate(_python_recovery(content)))


def test_cut_off_object_with_a_complete_inner_object_gives_no_row(spark):
    # Invented archive: the last object is cut off after a complete nested object.
    content = '{"Id":1,"A":2},{"Id":2,"Pos":{"Lat":1.5,"Long":2.5},"Call":"AB'
    df = spark.createDataFrame([("flights_3.json", content)], "archive_file string, content string")
    rows = [json.loads(r.record) for r in archive_records(split_archives(df)).orderBy("seq").collect()]
    assert rows == [{"Id": 1, "A": 2}]
    cut = split_archives(df).first()
    assert len(cut.records) == 1 and cut.cut_off


def test_split_parses_once_into_records_and_unreadable_ids(spark):
    df = spark.createDataFrame(BODIES, "snapshot_id long, body string")
    split = split_snapshots(df)
    assert sorted(map(tuple, records_of(split).collect())) == sorted(map(tuple, explode_snapshots(df).collect()))
    assert sorted(r.snapshot_id for r in unreadable_of(split).collect()) == [3, 4, 5]


def test_archives_keep_every_complete_object(spark):
    # Invented archives: objects nested six levels deep, and damaged text between good records.
    deep = '{"Id":1,"A":{"B":{"C":{"D":{"E":{"F":"}"}}}}}}'
    contents = [
        (f"{deep},{{\"Id\":2}},{deep},", [deep, '{"Id":2}', deep], 0, False),
        ('{"Id":1},{"Id":,"A":{}},{"Id":3},', ['{"Id":1}', '{"Id":3}'], 1, False),
        ('{"Id":1},oops {"Id":2},{"Spd":NaN},{"Id":4', ['{"Id":1}', '{"Id":2}'], 2, True),
        ('{"A":' * 3000 + "1" + "}" * 3000 + ",", ['{"A":' * 3000 + "1" + "}" * 3000], 0, False),
        ("", [], 0, False),
        (None, [], 0, False),
    ]
    df = spark.createDataFrame([(str(i), c[0]) for i, c in enumerate(contents)], "archive_file string, content string")
    for row in split_archives(df).collect():
        assert (row.records, row.skipped, row.cut_off) == contents[int(row.archive_file)][1:]


def test_elements_keep_their_type(spark):
    # Invented lists with texts that look like other JSON values, and a body with text after it.
    values = ["12", 12, "{x", '{"a":1}', {"a": 1}, None, "null", "[", [1, "é"], 20.1, True, '"', " "]
    bodies = [(1, json.dumps({"acList": values})), (2, json.dumps({"acList": ['{"a":1}']})), (3, '{"acList":[{"Id":1}]}]')]
    df = spark.createDataFrame(bodies, "snapshot_id long, body string")
    rows = sorted(explode_snapshots(df).collect(), key=lambda r: (r.snapshot_id, r.seq))
    assert [json.loads(r.record) for r in rows] == [*values, '{"a":1}']
    assert [r.snapshot_id for r in unreadable_of(split_snapshots(df)).collect()] == [3]


def test_only_whole_documents_are_split(spark):
    # Invented bodies with text after the document, and elements that are not objects.
    bodies = [(1, '{"acList":[{"Id":1}]} more'), (2, '{"acList":[{"Id":1}]}{"acList":[]}'), (3, '{"acList":["txt",5,null,[1],{"a":"b"},true]}')]
    df = spark.createDataFrame(bodies, "snapshot_id long, body string")
    rows = sorted(explode_snapshots(df).collect(), key=lambda r: r.seq)
    assert [(r.snapshot_id, json.loads(r.record)) for r in rows] == [(3, v) for v in ["txt", 5, None, [1], {"a": "b"}, True]]
    assert sorted(r.snapshot_id for r in unreadable_of(split_snapshots(df)).collect()) == [1, 2]
