"""Readers and writers round-trip through fresh folders; malformed export records are dropped."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from reviewlens.schemas import GENRES_SCHEMA, SUMMARY_SCHEMA
from reviewlens.sources.files import (
    read_lookup_csv,
    read_raw_csv,
    read_report,
    read_table,
    write_csv_export,
    write_mart,
    write_report,
    write_table,
)


def fresh(spark) -> str:
    base = spark.conf.get("spark.checkpoint.dir").replace("file:", "")
    return tempfile.mkdtemp(prefix="sources-", dir=base)


SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("n", T.LongType())]
)


def test_malformed_records_are_dropped(spark):
    folder = fresh(spark)
    # made-up export: a quoted newline with doubled quotes, a short record, a long record, a plain one
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as f:
        f.write('id,text,n\n1,"two\nlines ""quoted""",3\n2,short\n3,too,many,fields\n4,plain,5\n')
    rows = read_raw_csv(spark, os.path.join(folder, "export.csv"), SCHEMA).collect()
    assert [tuple(r) for r in rows] == [(1, 'two\nlines "quoted"', 3), (4, "plain", 5)]


def test_csv_export_round_trip_keeps_nulls_blanks_and_newlines(spark):
    folder = fresh(spark)
    rows = [(1, "", None), (2, None, 7), (3, "  padded  ", 1), (4, 'multi\nline "x", ok', 2), (5, "é😀", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    write_csv_export(df, f"{folder}/export")
    back = read_raw_csv(spark, f"{folder}/export", SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_lookup_csv(spark):
    folder = fresh(spark)
    with open(os.path.join(folder, "genres.csv"), "w", encoding="utf-8") as f:
        f.write("id,name\n1,Action\n2,Indie\nx,Broken\n")
    rows = [tuple(r) for r in read_lookup_csv(spark, os.path.join(folder, "genres.csv"), GENRES_SCHEMA).collect()]
    assert rows == [(1, "Action"), (2, "Indie")]


def test_tables_and_marts(spark):
    folder = fresh(spark)
    df = spark.range(0, 1000, numPartitions=7).selectExpr("id", "cast(id as string) as text", "id * 2 as n")
    write_table(df, f"{folder}/table")
    write_mart(df, f"{folder}/mart")
    parts = [name for name in os.listdir(f"{folder}/mart") if name.endswith(".parquet")]
    assert len(parts) == 1
    assert read_table(spark, f"{folder}/table", SCHEMA).exceptAll(df).count() == 0
    assert read_table(spark, f"{folder}/mart").count() == 1000
    assert read_table(spark, f"{folder}/absent", SCHEMA, missing_ok=True).count() == 0
    write_table(df.limit(10), f"{folder}/table")
    assert read_table(spark, f"{folder}/table").count() == 10


def test_report_round_trip(spark):
    folder = fresh(spark)
    row = spark.createDataFrame([(5, 2, 60.0, 3, "2024-01-01 00:00:00")], SUMMARY_SCHEMA)
    write_report(row, f"{folder}/summary")
    assert read_report(spark, f"{folder}/summary", SUMMARY_SCHEMA).collect() == row.collect()
    assert read_report(spark, f"{folder}/nothing", SUMMARY_SCHEMA).count() == 0


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,extra,id\nx,1,7\ny,2,none\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    assert [tuple(r) for r in read_lookup_csv(spark, str(tmp_path), schema).collect()] == [(7, "x")]
    with pytest.raises(ValueError, match="no column other"):
        read_lookup_csv(spark, str(tmp_path), T.StructType([T.StructField("other", T.StringType())]))


def test_files_may_order_their_columns_differently(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,id\nx,7\n")
    (tmp_path / "b part.csv").write_text("id,extra,name\n8,1,y\nbad,2,z\n")
    (tmp_path / "c.csv").write_text("")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    for read in (read_raw_csv, read_lookup_csv):
        found = read(spark, str(tmp_path), schema)
        assert sorted(map(tuple, found.collect())) == [(7, "x"), (8, "y")]
        assert found.count() == 2 and found.select("name").count() == 2  # whatever columns a query reads


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,price,text\n1,2.5,"two\nlines"\n2,3,x\n')
    found = read_raw_csv(spark, str(tmp_path))
    assert [t for _, t in found.dtypes] == ["int", "double", "string"] and found.count() == 2
