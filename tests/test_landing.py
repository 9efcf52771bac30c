"""Landed-line jobs against DuckDB statements of the same answers."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from txnrisk.operators.raw_lines import classify_lines, data_lines
from txnrisk.plans import landing
from txnrisk.sources import tables

CASES = [
    (landing.parse_raw_lines, landing.PARSE_RAW_LINES_SQL),
    (landing.quarantine_malformed_lines, landing.QUARANTINE_MALFORMED_LINES_SQL),
    (landing.landed_file_row_counts, landing.LANDED_FILE_ROW_COUNTS_SQL),
    (landing.class_balance_by_file, landing.CLASS_BALANCE_BY_FILE_SQL),
    (landing.csv_header_audit, landing.CSV_HEADER_AUDIT_SQL),
    (landing.duplicate_line_report, landing.DUPLICATE_LINE_REPORT_SQL),
    (landing.raw_rows_typed_table, landing.RAW_ROWS_TYPED_TABLE_SQL),
    (landing.repair_misread_objects, landing.REPAIR_MISREAD_OBJECTS_SQL),
    (landing.landed_volume_by_month, landing.LANDED_VOLUME_BY_MONTH_SQL),
    (landing.quarantine_share_by_month, landing.QUARANTINE_SHARE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, odd_duck, job, sql):
    assert_same(job(spark, odd_dir), odd_duck, sql)


def test_every_line_is_accounted_for(spark, sf_dir):
    counts = landing.landed_file_row_counts(spark, sf_dir).collect()
    kept = landing.parse_raw_lines(spark, sf_dir).count()
    rejected = landing.quarantine_malformed_lines(spark, sf_dir).count()
    assert kept == sum(r.kept_rows for r in counts)
    assert rejected == sum(r.rejected_lines for r in counts)
    headers = len(counts)
    assert sum(r.lines for r in counts) == kept + rejected + headers + sum(
        r.blank_lines for r in counts)


def test_small_dirty_file(spark):
    # Made-up lines covering each parse rule.
    rows = [
        ("raw/t.csv", 1, "Time,V1,Amount,Class"),
        ("raw/t.csv", 2, "0,1.5,10,0"),
        ("raw/t.csv", 3, "1,abc,10,0"),
        ("raw/t.csv", 4, ""),
        ("raw/t.csv", 5, "2,1.5,10\r"),
    ]
    df = spark.createDataFrame(rows, "object_key string, line_no long, line string")
    kinds = {r.line_no: (r.kind, r.reason)
             for r in classify_lines(df).select("line_no", "kind", "reason").collect()}
    assert kinds[1][0] == "header"
    assert kinds[3] == ("rejected", "field_count")
    assert kinds[4][0] == "blank"


def test_data_lines_are_neither_headers_nor_blank(spark):
    # Made-up lines, some without text or number.
    texts = ["", "\r", "\r\r", " ", "x\ry", "0,1\r", None, ",".join("0" * 31)]
    rows = [("raw/t.csv", n, line) for n in (1, 2, None) for line in texts]
    df = spark.createDataFrame(rows, "object_key string, line_no long, line string")
    want = classify_lines(df).filter("kind IN ('kept', 'rejected')").select(df.columns)
    assert sorted(map(str, data_lines(df).collect())) == sorted(map(str, want.collect()))
    assert {r.line for r in want.collect()} == {" ", "x\ry", "0,1\r", None, ",".join("0" * 31)}


def test_every_spelling_of_a_number_is_kept(spark):
    # Made-up lines: 29 plain fields, then the spelling, then the label.
    plain = "0," * 29
    usable = ["1", "+1.", "-.5e3", "Inf", "-Inf", "Infinity", "-Infinity"]
    fields = [q.format(x) for x in [*usable, "NaN", ""] for q in ("{}", '"{}"', ' " {} " ')]
    labels = {"0": True, "1": True, "01": True, "+1": True, "-0": True, "00": True, "2": False, "-1": False, "": False}
    rows = [(f"{plain}{x},0", x.strip(' "') in usable) for x in fields]
    rows += [(f"{plain}1,{x}", ok) for x, ok in labels.items()]
    df = spark.createDataFrame([("raw/t.csv", i, line) for i, (line, _) in enumerate(rows, 2)],
                               "object_key string, line_no long, line string")
    got = {r.line_no: (r.kind, r.valid) for r in classify_lines(df).collect()}
    assert [got[i] for i in range(2, len(rows) + 2)] == [("kept", ok) for _, ok in rows]


def test_infinite_values_of_a_larger_table(spark, data_root):
    large = f"{data_root}/sf0.1"
    lines = tables.txn_lines(spark, large).filter(F.col("line").rlike(r"(^|,)\"?-?Infinity"))
    kinds = {r[0] for r in classify_lines(lines).filter("reason = 'bad_number'").select("line").collect()}
    assert not [x for x in kinds if all(is_number(f) for f in x.strip("\r").split(",")[:30])]


def is_number(field: str) -> bool:
    try:
        float(field.strip(' "') or 0)
        return True
    except ValueError:
        return False


def test_months_that_do_not_exist_are_no_months(spark, tmp_path):
    at = datetime.datetime(2025, 3, 1, tzinfo=datetime.timezone.utc)
    rows = [(f"raw/{k}/x.csv", 1, "Time", at) for k in ("2025/13", "2025/00", "2025/02", "2025/03", "x")]
    spark.createDataFrame(rows, "object_key string, line_no long, line string, landed_at timestamp").write.parquet(
        str(tmp_path / "txn_lines.parquet"))
    assert [(r.objects, r.late_objects) for r in landing.landed_volume_by_month(spark, str(tmp_path)).collect()] == [(5, 1)]
