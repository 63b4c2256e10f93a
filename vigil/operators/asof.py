"""Readings with the latest earlier value of a reference tag beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigil.operators.episodes import HOUR_MS
from vigil.operators.joins import maybe_broadcast, measure

ROWS_PER_TASK = 2_000_000


def with_latest_value(
    readings: DataFrame, reference: str, time_name: str, value_name: str, span_ms: int = HOUR_MS, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Add the time and value of the latest reading of tag ``reference`` that is not after each reading.

    Of several at the same time, the greatest value counts. Reference readings
    without a finite value or a time (null or 0) don't count, and readings without
    a time get nulls.

    Time is split into spans. Within a span, readings and reference values are put
    in order together; a span with many readings is dealt over several tasks,
    each with all of its reference values. What was last before a span is found
    from one row per span.
    """
    timed = F.coalesce(F.col("dataTime") != 0, F.lit(False))
    span = F.floor(F.col("dataTime") / span_ms).alias("_span")
    usable = (F.col("tagName") == reference) & timed & (F.abs("value") < float("inf"))
    latest = F.struct(F.col("dataTime").alias("at"), F.col("value").alias("value"))
    spans = readings.where(timed).groupBy(span).agg(
        F.ceil(F.count("*") / rows_per_task).cast("int").alias("_ways"), F.max(F.when(usable, latest)).alias("_last")
    )
    earlier = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("_span", "_ways", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    side = maybe_broadcast(spans, measure(spans, F.lit(64)))

    values = readings.where(usable).groupBy(span, F.col("dataTime").alias("_at")).agg(F.max("value").alias("_v"))
    values = values.join(side, "_span").select(
        "_span",
        F.explode(F.sequence(F.lit(0), F.col("_ways") - 1)).alias("_way"),
        "_at",
        F.lit(0).alias("_row"),
        F.struct(F.col("_at").alias("at"), F.col("_v").alias("value")).alias("_here"),
    )
    rows = readings.where(timed).select("*", span).join(side, "_span")
    rows = rows.withColumns({"_way": F.floor(F.rand(0) * F.col("_ways")).cast("int"), "_at": F.col("dataTime"), "_row": F.lit(1)})
    together = rows.unionByName(values, allowMissingColumns=True)
    so_far = F.last("_here", ignorenulls=True).over(Window.partitionBy("_span", "_way").orderBy("_at", "_row"))
    found = together.withColumn("_found", so_far).where("_row = 1").withColumn("_found", F.coalesce("_found", "_carried"))
    found = found.select(*readings.columns, F.col("_found.at").alias(time_name), F.col("_found.value").alias(value_name))
    return found.unionByName(readings.where(~timed), allowMissingColumns=True)
