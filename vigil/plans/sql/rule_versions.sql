-- Every version of every tag's rule with the interval in which it was in force.
WITH versions AS (
    SELECT tagName, CAST(0 AS BIGINT) AS seq, rule, CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM ({stored_rules})
    UNION ALL
    SELECT DISTINCT tagName, seq, rule, changed_at FROM rule_changes
)
SELECT tagName, seq, rule, valid_from,
       lead(valid_from) OVER (PARTITION BY tagName ORDER BY seq) AS valid_to
FROM versions
