"""A live board of all tags: each one's newest reading and whether it is in alarm.

Every micro-batch stores the newest reading of the tags it brought, and nothing
of the others. Reading the board merges these and evaluates one reading for each
tag, so the verdicts follow the rules as they are at that moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.functions.codecs import decode_messages
from vigil.operators.evaluate import compile_rule_set, evaluate
from vigil.operators.partitioning import spread
from vigil.streaming.partials import Partials

READING = "struct<dataTime:bigint,broker_ts:timestamp,msg_partition:int,msg_offset:bigint,value:double>"


def board(root: str) -> Partials:
    """Per tag the reading with the greatest ``dataTime``; later arrival decides ties."""
    return Partials(root, "board", {"tagName": "string"}, {"newest": (READING, "max")})


def start_board(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the board under ``root`` up to date with a stream of messages."""

    def add(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(spread(batch.select("msg_partition", "msg_offset", "broker_ts", "value")))
        newest = F.max(F.struct("dataTime", "broker_ts", "msg_partition", "msg_offset", "value")).alias("newest")
        board(root).add(decoded.where(F.col("reason").isNull()).groupBy("tagName").agg(newest), batch_id)

    return (
        messages.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_board(spark: SparkSession, root: str, rules: DataFrame) -> DataFrame:
    """The board of all tags, judged by ``rules`` (``tagName``, ``rule``)."""
    readings = board(root).read(spark).select("tagName", "newest.dataTime", "newest.value", "newest.broker_ts")
    return evaluate(readings, compile_rule_set(rules)).drop("rule")
