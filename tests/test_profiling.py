"""Column profiles, against a plain count over the same rows."""

import datetime as dt
import re

import pyarrow.parquet as pq

from reviewlens import jobs
from reviewlens.operators import profiling


def kind(v):
    if v is None:
        return "nulls"
    if not isinstance(v, str):
        return {bool: "booleans", int: "integers", float: "decimals"}[type(v)]
    if not v.strip():
        return "blanks"
    text = v.strip(" \t\r\n")
    for pattern, name in ((r"-?[0-9]+", "integers"), (r"-?[0-9]+\.[0-9]+", "decimals"), (r"(?i:true|false)", "booleans")):
        if re.fullmatch(pattern, text):
            return name
    for shape, pattern, name in ((r"\d{4}-\d\d-\d\d", "%Y-%m-%d", "dates"), (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S", "timestamps")):
        if re.fullmatch(shape, text, re.ASCII):
            try:
                dt.datetime.strptime(text, pattern)
                return name
            except ValueError:
                pass
    return "texts"


def test_profile_equals_a_plain_count(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {(r["dataset"], r["column_name"]): r for r in jobs.profile_raw_exports(spark, folder).collect()}
    for dataset in {d for d, _ in got}:
        table = pq.read_table(f"{folder}/{dataset}.parquet")
        for name in table.column_names:
            values, row = table[name].to_pylist(), got.pop((dataset, name))
            kinds = [kind(v) for v in values]
            assert row["rows"] == len(values)
            assert {k: row[k] for k in profiling.KINDS} == {k: kinds.count(k) for k in profiling.KINDS}, name
            assert row["distinct_values"] == len(set(values) - {None}), name
    assert not got


def test_fitting_types_and_odd_values(spark):
    long = "x" * 50
    columns = {
        "whole": ["1", " -2\n", None, ""], "mixed": ["1", "2.50", "2.5", "\t"], "flag": ["True", "false", "FALSE", None],
        "day": ["2024-02-29", "2023-01-01", None, None], "moment": ["2024-02-29", "2024-02-29 23:59:59", None, " "],
        "no_day": ["2023-02-29", "2023-01-01", None, None], "nothing": [None, "", " ", None], "text": [long, long + "y", long, "1"],
        "a.b": ["1.", ".5", "+1", "1e3"],
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` string" for c in columns))
    zeros = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),)], "x double")
    got = {(r["dataset"], r["column_name"]): r for r in profiling.profile_columns({"t": df, "none": df.limit(0), "zeros": zeros}).collect()}
    types = {c: got["t", c]["fitting_type"] for c in columns}
    assert types == {
        "whole": "integer", "mixed": "decimal", "flag": "boolean", "day": "date", "moment": "timestamp",
        "no_day": "text", "nothing": "text", "text": "text", "a.b": "text",
    }
    assert got["t", "text"]["distinct_values"] == 3 and got["t", "nothing"]["blanks"] == 2
    assert got["none", "whole"]["rows"] == 0 and got["none", "whole"]["fitting_type"] == "text"
    assert got["zeros", "x"]["distinct_values"] == 2 and got["zeros", "x"]["decimals"] == 4
