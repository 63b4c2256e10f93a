-- Each message of the readings topic as a typed reading, or the reason it is not one.
WITH m AS (
    SELECT msg_partition, msg_offset, broker_ts, value AS message,
           CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
                THEN value::JSON END AS j
    FROM reading_messages
    WHERE topic = 'plant.readings.v1'
), f AS (
    SELECT *,
           json_type(j, '$.tagName') AS t_type, j ->> '$.tagName' AS t_text,
           json_type(j, '$.dataTime') AS d_type, j ->> '$.dataTime' AS d_text,
           json_type(j, '$.value') AS v_type, j ->> '$.value' AS v_text
    FROM m
), c AS (
    SELECT *,
           CASE
               WHEN j IS NULL THEN 'malformed'
               WHEN d_type IS NOT NULL AND d_type <> 'NULL'
                    AND NOT (d_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                             AND regexp_full_match(d_text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                             AND coalesce(TRY_CAST(d_text AS DECIMAL(38, 18)) % 1 = 0
                                          AND TRY_CAST(TRY_CAST(d_text AS DECIMAL(38, 18)) AS BIGINT) IS NOT NULL, false))
                    THEN 'malformed'
               WHEN v_type IS NOT NULL AND v_type <> 'NULL'
                    AND NOT (v_type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                             OR (v_type = 'VARCHAR' AND regexp_full_match(
                                 v_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)'))) THEN 'malformed'
               WHEN t_type IS NULL OR t_type = 'NULL' OR t_text = '' THEN 'missing_tag'
           END AS reason
    FROM f
)
SELECT msg_partition, msg_offset, broker_ts, message,
       CASE WHEN reason IS NULL THEN t_text END AS tagName,
       CASE WHEN reason IS NULL THEN coalesce(CAST(CAST(d_text AS DECIMAL(38, 18)) AS BIGINT), 0) END AS dataTime,
       CASE WHEN reason IS NULL THEN CAST(v_text AS DOUBLE) END AS value,
       reason
FROM c
