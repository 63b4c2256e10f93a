"""DuckDB statements of what the jobs return, over tables registered as views by name.

They restate each job's result independently of its Spark plan, for testing:
the building blocks live in ``sql/`` and are combined here per job. Instants
are returned as UTC timestamps without zone, as Spark returns them.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def _load(name: str, **parts: str) -> str:
    text = (_SQL / f"{name}.sql").read_text()
    return text.format(**parts) if parts else text


STORED_RULES_SQL = _load("stored_rules")
DECODED_MESSAGES_SQL = _load("decoded_messages")
CURRENT_POSITIONS_SQL = _load("current_positions")

DECODE_READINGS_SQL = (
    f"WITH d AS ({DECODED_MESSAGES_SQL}) SELECT msg_partition, msg_offset, tagName, dataTime, value, reason FROM d"
)
DECODED_READINGS_SQL = f"WITH d AS ({DECODED_MESSAGES_SQL}) SELECT tagName, dataTime, value FROM d WHERE reason IS NULL"
LANDED_READINGS_SQL = (
    f"WITH d AS ({DECODED_MESSAGES_SQL}) "
    "SELECT msg_partition, msg_offset, timezone('UTC', broker_ts) AS broker_ts, tagName, dataTime, value "
    "FROM d WHERE reason IS NULL"
)
MALFORMED_MESSAGES_SQL = (
    f"WITH d AS ({DECODED_MESSAGES_SQL}) "
    "SELECT msg_partition, msg_offset, message AS value, reason FROM d WHERE reason IS NOT NULL"
)
TOPIC_VALUES_SQL = "SELECT value FROM reading_messages WHERE topic = 'plant.readings.v1'"
RULE_LOOKUP_SQL = (
    f"WITH s AS ({STORED_RULES_SQL}) SELECT r.tagName, r.dataTime, r.value, s.rule "
    "FROM tag_readings r LEFT JOIN s ON r.tagName = s.tagName AND r.tagName <> ''"
)
RULED_READINGS_SQL = (
    f"WITH s AS ({STORED_RULES_SQL}) SELECT tagName, dataTime, value FROM tag_readings "
    "WHERE tagName <> '' AND tagName IN (SELECT tagName FROM s)"
)
BAND_ALARM_SQL = (
    "SELECT tagName, dataTime, value, "
    "coalesce(value, CAST('-inf' AS DOUBLE)) > 0 AND coalesce(value, CAST('-inf' AS DOUBLE)) < 10 AS isAlarm "
    "FROM tag_readings"
)
RULE_KEYS_SQL = "SELECT DISTINCT tagName, 'rule:' || tagName AS key FROM tag_readings WHERE tagName <> ''"
UPSERTED_RULES_SQL = _load("upserted_rules", stored_rules=STORED_RULES_SQL)
EXPORTED_RULE_STORE_SQL = _load("exported_rule_store", stored_rules=STORED_RULES_SQL)
RULE_VERSIONS_SQL = (
    f"WITH v AS ({_load('rule_versions', stored_rules=STORED_RULES_SQL)}) "
    "SELECT tagName, seq, rule, timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to FROM v"
)
COMMITTED_POSITIONS_SQL = (
    f"WITH p AS ({CURRENT_POSITIONS_SQL}) "
    "SELECT group_id, msg_partition, next_offset, timezone('UTC', committed_at) AS committed_at, commits FROM p"
)
PARTITION_LAG_SQL = (
    f"WITH l AS ({_load('partition_lag', current_positions=CURRENT_POSITIONS_SQL)}) "
    "SELECT msg_partition, position, pending, timezone('UTC', oldest_pending) AS oldest_pending FROM l"
)

# Job name -> the statement of what it returns.
REFERENCE_SQL: dict[str, str] = {
    "decode_readings": DECODE_READINGS_SQL,
    "load_rules": STORED_RULES_SQL,
    "lookup_rules": RULE_LOOKUP_SQL,
    "drop_unruled": RULED_READINGS_SQL,
    "range_alarm": BAND_ALARM_SQL,
    "rule_keys": RULE_KEYS_SQL,
    "partition_by_tag": DECODED_READINGS_SQL,
    "read_readings_stream": TOPIC_VALUES_SQL,
    "skip_malformed": MALFORMED_MESSAGES_SQL,
    "land_readings": LANDED_READINGS_SQL,
    "upsert_rules": UPSERTED_RULES_SQL,
    "export_rule_store": EXPORTED_RULE_STORE_SQL,
    "rule_history": RULE_VERSIONS_SQL,
    "committed_positions": COMMITTED_POSITIONS_SQL,
    "consumer_lag": PARTITION_LAG_SQL,
}
