"""JSON codecs of the alarm service, as column expressions.

Messages are decoded with one ``from_json`` pass into string fields, so numbers
sent as strings and tags sent as JSON numbers are accepted; each field is then
checked against a strict numeric pattern before it is cast. Encoding uses
``to_json``, which omits null members and writes NaN and infinities as the
strings ``"NaN"``, ``"Infinity"`` and ``"-Infinity"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil import schemas

MALFORMED = "malformed"
MISSING_TAG = "missing_tag"

RULE_KEY_PREFIX = "rule:"

# A message is parsed inside an object of ours, whose last member must be intact:
# so text after the message, or a second one, does not pass.
_WRAPPED = T.StructType(
    [
        T.StructField("m", T.StructType([T.StructField(name, T.StringType()) for name in ("tagName", "dataTime", "value")])),
        T.StructField("end", T.StringType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# A number as JSON spells it; dataTime must also be whole.
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
JSON_NUMBER_TEXT = f"^{JSON_NUMBER}$"
# A tagName member that is a number, with what follows it, and how Spark's parser may respell one.
NUMERIC_TAG = rf'("tagName"[ \t\n\r]*:[ \t\n\r]*)({JSON_NUMBER})(?=[ \t\n\r]*[,}}])'
RESPELLED_NUMBER = r'^-?[0-9]+[.E][0-9.E-]*$|^0$|^"?-?Infinity"?$'
# A decimal number with optional exponent, or NaN / Infinity with optional sign.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(NaN|Infinity)$"
# One JSON string literal, optionally surrounded by JSON white space, is left as a
# quoted text without backslashes once its escapes are removed.
JSON_ESCAPE = r'\\(["\\/bfnrt]|u[0-9a-fA-F]{4})'
PLAIN_STRING_TEXT = r'^[ \t\n\r]*"[^"\\\x00-\x1f]*"[ \t\n\r]*$'


def decode_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Decode the JSON text in column ``value`` into a typed reading.

    Adds ``tagName``, ``dataTime``, ``value`` and ``reason`` and keeps the
    original text as ``message``; other columns pass through. ``reason`` is
    ``malformed`` for null, empty or non-object text and for a present
    ``dataTime`` or ``value`` that is not numeric; else ``missing_tag`` for an
    absent, null or empty ``tagName``; else null. Rejected rows carry null
    reading fields. An absent ``dataTime`` decodes as 0. A ``tagName`` that is a
    number keeps the spelling it has in the message.
    """
    passthrough = [c for c in messages.columns if c != value]
    end = F.xxhash64(F.col(value)).cast("string")
    wrapped = F.concat(F.lit('{"m":'), F.col(value), F.lit(',"end":"'), end, F.lit('"}'))
    parsed = messages.select(
        *passthrough,
        F.col(value).alias("message"),
        F.from_json(wrapped, _WRAPPED, _JSON_OPTIONS).alias("_j"),
        end.alias("_end"),
    )
    j = F.col("_j")["m"]
    broken = (
        F.col("message").isNull()
        | j.isNull()
        | F.col("_j")["_corrupt_record"].isNotNull()
        | ~F.col("_j")["end"].eqNullSafe(F.col("_end"))
        | (j["value"].isNotNull() & ~j["value"].rlike(NUMBER_TEXT))
    )
    # The conditions below name each of these several times; as columns they are worked out once.
    fields = parsed.select(
        *passthrough,
        "message",
        broken.alias("_broken"),
        _as_spelled(F.col("message"), j["tagName"]).alias("_tag"),
        j["dataTime"].alias("_time_text"),
        _whole_number(j["dataTime"]).alias("_time"),
        j["value"].alias("_value"),
    )
    tag, time = F.col("_tag"), F.col("_time")
    malformed = F.col("_broken") | (F.col("_time_text").isNotNull() & time.isNull())
    reason = F.when(malformed, F.lit(MALFORMED)).when(tag.isNull() | (tag == ""), F.lit(MISSING_TAG))
    ok = reason.isNull()
    return fields.select(
        *passthrough,
        "message",
        F.when(ok, tag).alias("tagName"),
        F.when(ok, F.coalesce(time, F.lit(0).cast("bigint"))).alias("dataTime"),
        F.when(ok, F.col("_value").try_cast("double")).alias("value"),
        reason.alias("reason"),
    )


def _whole_number(text: Column) -> Column:
    """The BIGINT that ``text`` spells as a JSON number (12, 12.0, 1.2e1), else null."""
    exact = text.try_cast("decimal(38,18)")
    # Digits beyond the decimal's places would be rounded away; the double still shows them.
    whole = (exact == F.floor(exact)) & (exact.cast("double") == text.try_cast("double"))
    # Plain whole numbers, the usual case, need no decimals.
    return F.when(text.rlike(JSON_NUMBER_TEXT), F.coalesce(text.try_cast("bigint"), F.when(whole, exact.try_cast("bigint"))))


def _as_spelled(message: Column, tag: Column) -> Column:
    """``tag`` as the message spells it.

    The parser keeps strings, but rewrites numbers such as 1.10. Where a tag looks
    like one, the message is parsed again with its numeric tags in quotes.
    """
    quoted = F.regexp_replace(message, NUMERIC_TAG, '$1"$2"')
    return F.when(tag.rlike(RESPELLED_NUMBER), F.from_json(quoted, "tagName string", _JSON_OPTIONS)["tagName"]).otherwise(tag)


def json_string_literal(text: Column) -> Column:
    """Decode one JSON string literal; null when the text is not exactly one."""
    decoded = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(T.StringType()))
    return F.when(F.regexp_replace(text, JSON_ESCAPE, "").rlike(PLAIN_STRING_TEXT), F.element_at(decoded, 1))


def to_json_string_literal(text: Column) -> Column:
    """Encode text as one JSON string literal; null stays null."""
    wrapped = F.to_json(F.array(text))
    return F.when(text.isNotNull(), wrapped.substr(F.lit(2), F.length(wrapped) - 2))


def rule_key(tag: Column) -> Column:
    """Store key of a tag's rule: ``rule:`` followed by the tag, byte for byte."""
    return F.concat(F.lit(RULE_KEY_PREFIX), tag)


def tag_of_rule_key(key: Column) -> Column:
    """Inverse of :func:`rule_key`; tags may themselves contain ``:``."""
    return key.substr(F.lit(len(RULE_KEY_PREFIX) + 1), F.length(key))


def encode_result() -> Column:
    """JSON message text of a verdict: tagName, isAlarm, dataTime."""
    return F.to_json(F.struct("tagName", "isAlarm", "dataTime"))


def encode_alarm() -> Column:
    """JSON document text of an alarm snapshot: tagName, rule, dataTime, value."""
    return F.to_json(F.struct("tagName", "rule", "dataTime", "value"))


def encode_reading() -> Column:
    """JSON message text of a reading, decodable by :func:`decode_messages`."""
    return F.to_json(F.struct("tagName", "dataTime", "value"))


def decode_result(text: Column) -> Column:
    """Parse a verdict message back into (tagName, isAlarm, dataTime)."""
    return F.from_json(text, schemas.RESULT)
