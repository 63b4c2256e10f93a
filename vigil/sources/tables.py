"""Readers of the service's inputs from files.

Every reader takes an explicit path and applies an explicit schema, so no
schema inference runs and tags such as ``007`` stay text. Filters and column
selections applied downstream reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_messages(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Exported topic records; only ``topic`` when given (pushed to the scan)."""
    df = spark.read.schema(schemas.MESSAGES).parquet(path)
    return df if topic is None else df.where(F.col("topic") == topic)


def read_tag_readings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.READING).parquet(path)


def read_rule_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RULE_STORE).parquet(path)


def read_rule_changes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RULE_CHANGES).parquet(path)


def read_offset_commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.OFFSET_COMMITS).parquet(path)
