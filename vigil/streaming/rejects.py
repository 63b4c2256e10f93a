"""Second chances for rejected readings, after the rules were corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.evaluate import compile_rule_set, evaluate
from vigil.sinks import files
from vigil.workspace import is_complete

RETRIED = "retried"
RETRIED_SCHEMA = (
    "msg_partition int, msg_offset bigint, tagName string, dataTime bigint, value double, old_reason string,"
    " rule string, isAlarm boolean, reason string"
)


def retry_rejects(spark: SparkSession, root: str, rules: DataFrame) -> DataFrame:
    """Evaluate the quarantined readings of the service at ``root`` again, under ``rules``.

    New verdicts and alarm snapshots join those of the service, and their readings
    leave the quarantine. Messages that could not be decoded stay there. Returns
    every reading tried, with ``old_reason`` and its new verdict or reason.

    Each retry has a number of its own, counted down from -1 next to the
    service's batches. The outcome is stored first and the readings are
    released last, so a retry that broke off is finished by the next call with
    the same outcome, and nothing is delivered twice.
    """
    number = -1
    while is_complete(spark, files.batch_path(root, files.SETTLED, number)):
        number -= 1
    path = files.batch_path(root, RETRIED, number)
    if not is_complete(spark, path):
        waiting = files.read_quarantine(spark, root).where(F.col("stage") == "evaluate")
        waiting = waiting.select("msg_partition", "msg_offset", "tagName", "dataTime", "value", F.col("reason").alias("old_reason"))
        evaluate(waiting, compile_rule_set(rules)).write.mode("overwrite").parquet(path)
    outcome = spark.read.schema(RETRIED_SCHEMA).parquet(path)
    settled = outcome.where(F.col("reason").isNull())
    files.write_verdicts(settled.select("tagName", "isAlarm", "dataTime"), root, number)
    files.write_alarm_snapshots(settled.where("isAlarm"), root, number)
    files.write_settled(settled, root, number)
    return outcome
