"""vigil: rule-based alarming on sensor readings, on Spark.

Readings arrive as JSON messages; each sensor ("tag") has one boolean rule
over its value ``x`` in a key-value rule store. vigil decodes the messages,
joins each reading to its tag's rule, evaluates the rules as native Spark
expressions, publishes a verdict for every evaluated reading, stores a
snapshot of every alarm by tag, and sets bad messages and rules aside with a
reason instead of failing. The same transforms run over tables (backfills,
reports) and over streams (the alarm service).
"""

# Defaults of the plant's deployment: the readings topic and its retries, the alarm service's
# consumer group, and the grid frequency tag that alarm look-ups default to.
TOPIC = "plant.readings.v1"
RETRY_TOPIC = "plant.readings.retry"
ALARM_GROUP = "alarm-eval"
GRID_FREQUENCY_TAG = "GRID.MAIN.FREQ"
