"""Timesheet CSV files: header-based reading, quarantine, drift, copies, and the report file."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shiftpay.operators import csv_lines as C
from shiftpay.plans.payroll import run_payroll
from shiftpay.sources.report_csv import read_report_csv, write_report_csv
from shiftpay.sources.timesheet_csv import read_csv_lines, read_timesheet_csv

BOM = "\ufeff"  # byte-order mark
T0 = dt.datetime(2024, 2, 3, 8, 0)


def lines_df(spark, files):
    """Made-up uploaded files: {name: (received_at, [line, ...])} as one row per line."""
    rows, line_id = [], 0
    for name, (received, lines) in files.items():
        for no, text in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, name, no, text, received))
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, content string, "
                                       "received_at timestamp_ntz")


FILES = {
    "a.csv": (T0, ["Person Name,Person ID,Date,Start,End", "Ann,1,3.2.2024,9:00,17:00",
                   '"Smith, John",2,3.2.2024,8:00,12:00', "", "Person Name,Person ID,Date,Start,End",
                   "Ann,1,4.2.2024,9:00", "Ann,1,5.2.2024,9:00,17:00"]),
    "b.csv": (T0, [BOM + "Person ID, Person Name, Date, Start, End, Unit\r", "7, Bea ,3.2.2024,22:00,6:00,U1\r",
                   "   \r"]),
    "c.csv": (T0, ["Person Name,Person ID,Date,Start", "Cid,3,3.2.2024,9:00"]),
    "a (1).csv": (T0 + dt.timedelta(hours=1), ["Person Name,Person ID,Date,Start,End", "Ann,1,3.2.2024,9:00,17:00",
                                               '"Smith, John",2,3.2.2024,8:00,12:00', "",
                                               "Person Name,Person ID,Date,Start,End", "Ann,1,4.2.2024,9:00",
                                               "Ann,1,5.2.2024,9:00,17:00"]),
}


def test_rows_are_read_by_header_names(spark):
    classified = C.classified_lines(lines_df(spark, FILES))
    rows = {(r.file_name, r.line_no): (r.person_name, r.person_id, r.work_date, r.start_time, r.end_time)
            for r in C.timesheet_rows(classified).collect()}
    assert rows[("a.csv", 2)] == ("Ann", "1", "3.2.2024", "9:00", "17:00")
    assert rows[("a.csv", 3)] == ("Smith, John", "2", "3.2.2024", "8:00", "12:00")
    assert rows[("b.csv", 2)] == ("Bea", "7", "3.2.2024", "22:00", "6:00")
    assert ("a.csv", 4) not in rows and ("a.csv", 5) not in rows and ("b.csv", 3) not in rows
    quarantine = {(r.file_name, r.line_no): r.reason for r in C.quarantined_lines(classified).collect()}
    assert quarantine == {("a.csv", 6): "field_count", ("c.csv", 2): "missing_column",
                          ("a (1).csv", 6): "field_count"}


def test_header_layout_is_described(spark):
    drift = {r.file_name: r for r in C.schema_drift(lines_df(spark, FILES)).collect()}
    b = drift["b.csv"]
    assert b.header_columns == ["Person ID", "Person Name", "Date", "Start", "End", "Unit"]
    assert (b.missing_columns, b.extra_columns, b.standard_order, b.crlf, b.bom, b.lines) == \
        ([], ["Unit"], False, True, True, 3)
    assert drift["c.csv"].missing_columns == ["End"] and drift["a.csv"].standard_order


def test_reuploads_are_found_by_content(spark):
    dups = [(r.file_name, r.original_file_name) for r in C.duplicate_files(lines_df(spark, FILES)).collect()]
    assert dups == [("a (1).csv", "a.csv")]


def test_same_hash_sums_alone_do_not_make_a_copy(spark):
    files = {"x.csv": (T0, ["h", "1", "2"]), "y.csv": (T0 + dt.timedelta(1), ["h", "2", "1"])}
    assert C.duplicate_files(lines_df(spark, files)).count() == 0


def test_csv_files_on_disk_are_read_by_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "one.csv"), "w", encoding="utf-8") as f:
        f.write("Person Name, Person ID, Date, Start, End\nJohn Smith, 8, 26.3.2014, 13:15, 2:00\n")
    with open(os.path.join(folder, "two.csv"), "w", encoding="utf-8") as f:
        f.write("Date,End,Person ID,Extra,Person Name,Start\n26.3.2014,17:00,008,x,Ann,9:00\n")
    rows = sorted((r.person_name, r.person_id, r.work_date, r.start_time, r.end_time)
                  for r in read_timesheet_csv(spark, folder).collect())
    assert rows == [("Ann", "008", "26.3.2014", "9:00", "17:00"),
                    ("John Smith", "8", "26.3.2014", "13:15", "2:00")]


def test_report_file_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up names with commas, quotes and a backslash; ids with leading zeros.
    report = spark.createDataFrame(
        [("007", 'Smith, "Jo"', 1.5, 0.0, 0.25), ("10", "a\\b", 2.0, 1.0, 0.0), ("2", "Ann", 3.0, 0.0, 0.0)],
        "person_id string, person_name string, salary double, evening_part double, overtime_part double")
    folder = os.path.join(scratch_dir, "report")
    write_report_csv(report, folder)
    parts = [p for p in os.listdir(folder) if p.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as f:
        text = f.read().splitlines()
    assert text[0] == "Person ID,Person Name,Salary,Evening part,Overtime part"
    assert [line.split(",")[0] for line in text[1:]] == ["007", "10", "2"]
    back = sorted(tuple(r) for r in read_report_csv(spark, folder).collect())
    assert back == sorted(tuple(r) for r in report.collect())
    write_report_csv(report.filter(F.col("person_id") == "2"), folder)
    assert read_report_csv(spark, folder).count() == 1


def test_csv_file_with_bom_and_crlf(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "crlf")
    os.makedirs(folder)
    with open(os.path.join(folder, "w.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(BOM + "Person ID,Person Name,Date,Start,End\r\n7,Bea,3.2.2024,22:00,6:00\r\n\r\n")
    rows = [(r.person_id, r.person_name, r.end_time) for r in read_timesheet_csv(spark, folder).collect()]
    assert rows == [("7", "Bea", "6:00")]


def test_wage_report_from_a_csv_path(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "march.csv"), "w", encoding="utf-8") as file:
        file.write("Person Name,Person ID,Date,Start,End\nAnn,1,3.3.2024,4:00,6:00\nAnn,1,3.3.2024,10:00,17:00\n"
                   "Ann,1,3.3.2024,20:00,3:00\n"
                   "Bob,2,31.2.2024,9:00,17:00\n")
    report = run_payroll(spark, read_timesheet_csv(spark, folder), os.path.join(scratch_dir, "out"))
    assert [(r.person_id, r.salary, r.evening_part, r.overtime_part) for r in report.collect()] == \
        [("1", 82.93, 9.8, 50.63)]


def test_a_line_of_quotes_is_quarantined(spark):
    lines = {"a.csv": (T0, ["Person Name,Person ID,Date,Start,End", '"' * 100_000, '"a" "b",1,2', ",1,3.2.2024,9:00,10:00"])}
    found = {r.line_no: r.reason for r in C.classified_lines(lines_df(spark, lines)).collect()}
    assert found == {2: C.FIELD_COUNT, 3: C.FIELD_COUNT, 4: None}


def test_lines_of_a_file_read_by_several_tasks_are_numbered_through(spark, scratch_dir):
    lines = ["Person Name,Person ID,Date,Start,End"] + [f"P{i},{i},1.3.2024,8:00,16:00" for i in range(3000)]
    for name in ("a.csv", "b.csv"):
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        read = read_csv_lines(spark, scratch_dir)
        found = sorted((r.file_name[-5:], r.line_no, r.content) for r in read.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == [(name, i + 1, line) for name in ("a.csv", "b.csv") for i, line in enumerate(lines)]


def test_payroll_from_a_path_pays_or_quarantines_every_line(spark, scratch_dir):
    """Made-up files: two column orders, a short line, an impossible date, equal lines and a quoted name."""
    from shiftpay.plans.csv_files import run_payroll_from_path
    files, out = os.path.join(scratch_dir, "files"), os.path.join(scratch_dir, "out")
    os.mkdir(files)
    with open(os.path.join(files, "a.csv"), "w", newline="") as f:
        f.write("Person Name,Person ID,Date,Start,End\nAnn,007,1.3.2014,4:00,6:00\nAnn,007,1.3.2014,10:00,17:00\n"
                "Ann,007,1.3.2014\nBob,2,31.2.2014,8:00,16:00\n")
    with open(os.path.join(files, "b.csv"), "w", newline="") as f:
        f.write('End,Start,Date,Note,Person ID,Person Name\r\n3:00,20:00,1.3.2014,x,007,Ann\r\n'
                '9:00,8:00,2.3.2014,,3,"O""Neil, C\\"\r\n9:00,8:00,2.3.2014,,3,"O""Neil, C\\"\r\n')
    for path in (files, os.path.join(files, "*.csv")):
        report = run_payroll_from_path(spark, path, out)
        assert sorted(map(tuple, report.collect())) == [("007", "Ann", 82.93, 9.80, 50.63), ("3", 'O"Neil, C\\', 7.5, 0.0, 0.0)]
        lines = spark.read.parquet(os.path.join(out, "quarantine", "lines")).collect()
        values = spark.read.parquet(os.path.join(out, "quarantine", "values")).collect()
        assert [(r.line_no, r.reason) for r in lines] == [(4, "field_count")]
        assert [(r.line_no, r.reason, r.person_name) for r in values] == [(5, "bad_date", "Bob")]
    assert run_payroll_from_path(spark, os.path.join(files, "a.csv"), out).count() == 1
