"""Reading input tables and keeping intermediate ones where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.workspace import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return in_small_batches(spark.read.parquet(f"{folder}/{name}.parquet"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then start from files that outlive any executor, and all of
    them see the same rows.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session now hands Python at most 1,000 rows at a time.

    Texts can be long, and Spark's usual 10,000 of them may exceed a worker's memory.
    """
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= 1000:
        conf.set(name, 1000)
    return df
