"""What raw exports hold, column by column, to find errors and to declare schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.columns import NOT_BLANK

KINDS = ("nulls", "blanks", "integers", "decimals", "booleans", "dates", "timestamps", "texts")
#: Longer values are told apart by their SHA-256 digest, so that no long text is exchanged.
LONGEST_KEPT = 40

_TYPED = (
    (T.IntegralType, "integers"),
    ((T.FractionalType, T.DecimalType), "decimals"),
    (T.BooleanType, "booleans"),
    (T.DateType, "dates"),
    ((T.TimestampType, T.TimestampNTZType), "timestamps"),
)


def _text_kind(value: Column) -> Column:
    text = F.regexp_replace(value, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    return (
        F.when(~value.rlike(NOT_BLANK), "blanks")
        .when(text.rlike(r"^-?[0-9]+\z"), "integers")
        .when(text.rlike(r"^-?[0-9]+\.[0-9]+\z"), "decimals")
        .when(F.lower(text).isin("true", "false"), "booleans")
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & text.try_cast("date").isNotNull(), "dates")
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z") & text.try_cast("timestamp_ntz").isNotNull(), "timestamps")
        .otherwise("texts")
    )


def _cell(field: T.StructField) -> Column:
    """A column's name, and its value's kind and text."""
    value, kind = F.col(f"`{field.name}`"), None
    if isinstance(field.dataType, T.StringType):
        kind = _text_kind(value)
        value = F.when(F.char_length(value) > LONGEST_KEPT, F.sha2(value, 256)).otherwise(value)
    else:
        kind = F.lit(next((k for types, k in _TYPED if isinstance(field.dataType, types)), "texts"))
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            value = value + F.lit(0.0)  # makes -0.0 and 0.0 one value
        value = value.cast("string")
    return F.struct(F.lit(field.name).alias("column_name"), F.when(value.isNull(), "nulls").otherwise(kind).alias("kind"), value.alias("value"))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: how many values of each kind, how many distinct ones, and the type that fits all.

    Every value is of one kind. Text is judged by what it says, without white space at its ends; other
    columns by their type. Equal values are counted where they are read, before anything is exchanged.
    A table without rows has zeros and the type ``text``.
    """
    cells = reduce(DataFrame.unionAll, [
        df.select(F.lit(name).alias("dataset"), F.inline(F.array(*[_cell(f) for f in df.schema]))) for name, df in tables.items()
    ])
    counted = (
        cells.groupBy("dataset", "column_name", "kind", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("dataset", "column_name")
        .agg(
            F.sum("n").alias("rows"),
            *[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(k) for k in KINDS],
            F.count("value").alias("distinct_values"),
        )
    )
    spark = cells.sparkSession
    every = spark.createDataFrame([(name, c) for name, df in tables.items() for c in df.columns], "dataset string, column_name string")
    filled = every.join(counted, ["dataset", "column_name"], "left").fillna(0)
    told = F.col("rows") - F.col("nulls") - F.col("blanks")
    fitting = (
        F.when(told == 0, "text")
        .when(F.col("integers") == told, "integer")
        .when(F.col("integers") + F.col("decimals") == told, "decimal")
        .when(F.col("booleans") == told, "boolean")
        .when(F.col("dates") == told, "date")
        .when(F.col("dates") + F.col("timestamps") == told, "timestamp")
        .otherwise("text")
    )
    return filled.select("dataset", "column_name", "rows", *KINDS, "distinct_values", fitting.alias("fitting_type"))
