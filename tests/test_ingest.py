"""CSV extract lines and run-log lines built by hand (contents made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blotter.sources import extracts, runlog

HEADER = ",".join(extracts.EXPECTED_HEADER)
GOOD = ('1,ZZ000001,03/15/2020 01:30:00 PM,001XX W TEST ST,0486,BATTERY,"a ""b"", c",STREET,TRUE,False,0712,007,'
        '20,68,08B,1176000,1863000,2020,03/16/2020 01:00:00 PM,41.8,NA,"(41.8, -87.7)"')


def lines(spark, files: dict[str, list[str]]):
    rows = [(f, i + 1, line) for f, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_number long, line string")


def test_split_fields(spark):
    df = spark.createDataFrame([('x,"a ""b"", c",,z',)], "l string")
    assert df.select(extracts.split_fields(F.col("l"))).first()[0] == ["x", 'a "b", c', "", "z"]


def test_typed_row_binds_by_header_name(spark):
    df = lines(spark, {"a.csv": [HEADER, GOOD]})
    parsed = extracts.parse_extract_lines(df)
    row = extracts.typed_extract_rows(parsed).first()
    assert row["id"] == 1 and row["description"] == 'a "b", c'
    assert row["iucr"] == "0486" and row["beat"] == 712 and row["district"] == 7
    assert row["arrest"] is True and row["domestic"] is False
    assert row["longitude"] is None and row["date"] == dt.datetime(2020, 3, 15, 13, 30)


def test_reordered_and_extra_columns(spark):
    names = list(extracts.EXPECTED_HEADER)
    values = ["2", "ZZ000002", "03/15/2020 12:05:00 AM", "B", "0110", "HOMICIDE", "D", "L", "false", "true",
              "111", "1", "1", "1", "01A", "1", "2", "2020", "", "41.9", "-87.6", "(41.9, -87.6)"]
    order = list(range(len(names)))[::-1]
    header = ",".join(["Extra"] + [names[i] for i in order])
    line = ",".join(["x"] + [('"' + values[i] + '"' if "," in values[i] else values[i]) for i in order])
    row = extracts.typed_extract_rows(extracts.parse_extract_lines(lines(spark, {"b.csv": [header, line]}))).first()
    assert row["id"] == 2 and row["primary_type"] == "HOMICIDE" and row["updated_on"] is None
    assert row["date"] == dt.datetime(2020, 3, 15, 0, 5) and row["latitude"] == 41.9


def test_quarantine_reasons(spark):
    no_lat = ",".join(n for n in extracts.EXPECTED_HEADER if n != "Latitude")
    df = lines(spark, {
        "ok.csv": [HEADER, GOOD, "", "1,2,3", GOOD.replace(",TRUE,", ",Y,"), GOOD.replace("03/15/2020 01:30:00 PM", ""),
                   GOOD + "\r"],
        "nolat.csv": [no_lat, "anything"],
    })
    parsed = extracts.parse_extract_lines(df)
    got = {(r["file_name"], r["line_number"]): r["reason"] for r in extracts.quarantined_extract_lines(parsed).collect()}
    assert got == {("ok.csv", 3): "blank", ("ok.csv", 4): "field_count", ("ok.csv", 5): "bad_value",
                   ("ok.csv", 6): "bad_value", ("nolat.csv", 2): "missing_column"}
    assert extracts.typed_extract_rows(parsed).count() == 2


def test_header_check(spark):
    hdr = ",".join(["Extra", "Case Number", "ID"] + [n for n in extracts.EXPECTED_HEADER[2:] if n != "Location"])
    r = extracts.header_check(lines(spark, {"h.csv": [hdr + "\r", "x", ""]})).first()
    assert r["missing"] == ["Location"] and r["extra"] == ["Extra"] and r["reordered"] is True
    assert r["data_lines"] == 2 and r["crlf"] is True and r["header_columns"] == 22


def test_log_lines(spark):
    df = lines(spark, {"run.jsonl": [
        '{"time": "2020-01-02 03:04:05", "segment": "validate", "level": "INFO", "message": "Validation started"}',
        '{"time": "2020-01-02 03:04:06", "segment": "validate", "level": "ERROR", "message": "Validation failed", '
        '"duration_seconds": 1.5, "details": {"error": "boom"}, "error": "Traceback\\nboom", "extra": 1}',
        '{"time": "2020-01-02 03:04:06", "segment": "valid',
        "[1, 2]",
    ]})
    recs = runlog.log_records(df).orderBy("line_number").collect()
    assert len(recs) == 2 and recs[1]["details"] == {"error": "boom"} and recs[1]["duration_seconds"] == 1.5
    assert recs[1]["error"] == "Traceback\nboom" and recs[0]["time"] == dt.datetime(2020, 1, 2, 3, 4, 5)
    assert sorted(r["line_number"] for r in runlog.rejected_log_lines(df).collect()) == [3, 4]


def test_csv_files_on_disk(spark, tmp_path):
    from blotter.sources import csv_files

    # Two made-up extract files: one in the usual layout, one reordered.
    names = list(extracts.EXPECTED_HEADER)
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "one.csv").write_text(HEADER + "\n" + GOOD + "\n")
    typed = csv_files.read_incident_csv(spark, str(tmp_path / "a")).collect()
    assert len(typed) == 1 and typed[0]["description"] == 'a "b", c' and typed[0]["district"] == 7
    assert typed[0]["longitude"] is None and typed[0]["iucr"] == "0486"
    fields = extracts_fields(spark, GOOD)
    order = list(range(len(names)))[::-1]
    rev = ",".join(names[i] for i in order) + "\n" + ",".join(
        ('"' + fields[i].replace('"', '""') + '"') if ("," in fields[i] or '"' in fields[i]) else fields[i] for i in order
    ) + "\n"
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "one.csv").write_text(HEADER + "\n" + GOOD + "\n")
    (tmp_path / "b" / "two.csv").write_text(rev)
    rows, bad = csv_files.read_csv_extract_files(spark, str(tmp_path / "b"))
    got = rows.collect()
    assert len(got) == 2 and bad.count() == 0
    assert {r["description"] for r in got} == {'a "b", c'} and {r["beat"] for r in got} == {712}


def test_lines_of_files_read_in_parts(spark, tmp_path):
    from blotter.sources import csv_files

    texts = {f"{k}.csv": [f"{k} {n}" + "x" * (n % 40) + "\r" * (n % 2) for n in range(400 * k)] + ["", "end"] for k in (1, 2, 3)}
    for name, content in texts.items():
        (tmp_path / name).write_bytes(("\n".join(content) + "\n").encode())
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        rows = csv_files.read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    got = {(r["file_name"].rsplit("/", 1)[1], r["line_number"]): r["line"] for r in rows}
    assert len(got) == len(rows) and got == {(name, n): line for name, content in texts.items() for n, line in enumerate(content, 1)}


def extracts_fields(spark, line):
    return spark.createDataFrame([(line,)], "l string").select(extracts.split_fields(F.col("l"))).first()[0]


def test_marker_ignoring_parse(spark):
    from blotter.functions.timefmt import parse_feed_time_ignoring_marker

    df = spark.createDataFrame([("03/15/2020 01:30:00 PM",), ("03/15/2020 12:05:00 AM",)], "d string")
    got = [r[0].hour for r in df.select(parse_feed_time_ignoring_marker(F.col("d"))).collect()]
    assert got == [1, 12]


def test_a_line_is_cut_into_fields_once_where_reasons_are_filtered(spark):
    lines = spark.createDataFrame([("a.csv", 1, "ID,Date"), ("a.csv", 2, "1,x")], "file_name string, line_number long, line string")
    rejected = extracts.quarantined_extract_lines(extracts.parse_extract_lines(lines))
    plan = rejected._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 2  # one for headers, one for lines
    assert [r["reason"] for r in rejected.collect()] == ["missing_column"]
