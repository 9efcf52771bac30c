"""The catalog against counts in plain Python."""

from __future__ import annotations

from txnrisk.plans import catalog


def test_distinct_values_of_every_kind(spark):
    nan = float("nan")
    rows = [("", 0.0, [0.0], (1, 0.0)), ("a", -0.0, [-0.0], (1, -0.0)), ("A", nan, [nan, None], (None, nan)),
            (None, None, None, None), ("a", nan, [nan, None], (None, nan)), (" a", 1.0, [], (2, None))]
    df = spark.createDataFrame(rows, "Text string, x double, list array<double>, pair struct<i:int,x:double>")
    got = [(r.column_name, r.position, r.type, r.rows, r.nulls, r.distinct_values)
           for r in sorted(catalog.table_catalog("t", df).collect(), key=lambda r: r.position)]
    assert got == [("Text", 1, "string", 6, 1, 4), ("x", 2, "double", 6, 1, 3), ("list", 3, "array<double>", 6, 1, 3),
                   ("pair", 4, "struct<i:int,x:double>", 6, 1, 3)]
    assert {r.rows for r in catalog.table_catalog("t", df.limit(0)).collect()} == {0}


def test_every_table_is_listed(spark, sf_dir):
    rows = catalog.dataset_catalog(spark, sf_dir).collect()
    assert {r.table_name for r in rows} == set(catalog.TABLES)
    assert all(r.distinct_values + r.nulls <= r.rows for r in rows)
