"""Record types of the alarm service, as Spark schemas.

``dataTime`` is epoch milliseconds; it is copied through and never orders,
windows or deduplicates anything.
"""

from pyspark.sql import types as T

MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

READING = T.StructType(
    [
        T.StructField("tagName", T.StringType()),
        T.StructField("dataTime", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]
)

RULE_STORE = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

RULE_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("tagName", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

OFFSET_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

RESULT = T.StructType(
    [
        T.StructField("tagName", T.StringType()),
        T.StructField("isAlarm", T.BooleanType()),
        T.StructField("dataTime", T.LongType()),
    ]
)
