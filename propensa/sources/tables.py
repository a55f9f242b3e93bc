"""Typed readers for the input tables.

Each reader passes an explicit schema so that only the listed columns and
nested fields are read from Parquet; the session schema in particular keeps
the wide hit records down to the four fields the jobs use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DIMENSIONS = T.ArrayType(
    T.StructType([T.StructField("index", T.LongType()), T.StructField("value", T.StringType())])
)

HIT = T.StructType(
    [
        T.StructField("hitNumber", T.LongType()),
        T.StructField(
            "eventInfo",
            T.StructType(
                [
                    T.StructField("eventCategory", T.StringType()),
                    T.StructField("eventAction", T.StringType()),
                ]
            ),
        ),
        T.StructField("customDimensions", DIMENSIONS),
    ]
)

SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("customDimensions", DIMENSIONS),
        T.StructField("hits", T.ArrayType(HIT)),
        T.StructField("exportedAt", T.TimestampNTZType()),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("proba", T.DoubleType()),
        T.StructField("model", T.StringType()),
        T.StructField("predicted_week", T.StringType()),
    ]
)

REGISTRY = T.StructType(
    [
        T.StructField("training_date", T.StringType()),
        T.StructField("file_name_in_bucket", T.StringType()),
        T.StructField("f1_score", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("roc_acu", T.DoubleType()),
    ]
)

LOOKUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("caller", T.StringType()),
    ]
)

FUNCTION_CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("function", T.StringType()),
        T.StructField("called_at", T.TimestampNTZType()),
        T.StructField("args", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "ga_sessions", SESSIONS)


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "predictions", PREDICTIONS)


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "model_registry", REGISTRY)


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "lookup_requests", LOOKUP_REQUESTS)


def function_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "function_calls", FUNCTION_CALLS)
