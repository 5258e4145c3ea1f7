"""Delivered CSV files and CSV exports, read by position and by plain readers."""

from __future__ import annotations

from carepulse import schemas
from carepulse.sources import feeds, sinks
from carepulse.sources.storage import new_run_dir

# Made up for the test: a delivered file with empty, quoted and odd fields.
DELIVERED = 'MEMBER,x\n1,"a ""b"", c",30, M,"",2020-01-01,NULL,\\N\n2,,,"two\nlines",Köln,,,\n'


def test_delivered_fields_arrive_unchanged(spark):
    path = new_run_dir(spark, "csv-test")
    spark.createDataFrame([(DELIVERED.rstrip("\n"),)], "value string").coalesce(1).write.text(path)
    got = [tuple(r) for r in feeds.csv_scan(spark, path, schemas.raw_schema("members")).orderBy("member_id").collect()]
    assert got == [("1", 'a "b", c', 30, " M", "", "2020-01-01", "NULL", "\\N"),
                   ("2", None, None, "two\nlines", "Köln", None, None, None)]


def test_export_reads_back_with_header_and_schema_alone(spark):
    rows = [(1, None, " x "), (2, 'say "hi", all', None), (3, "\\N", "é")]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    path = sinks.csv_sink(df, new_run_dir(spark, "csv-test"))
    assert sorted(map(tuple, spark.read.schema(df.schema).option("header", True).csv(path).collect())) == rows
