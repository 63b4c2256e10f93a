-- Per tag, the rule write with the greatest seq; stored rules are writes with seq 0.
WITH stored AS ({stored_rules}),
writes AS (
    SELECT tagName, CAST(0 AS BIGINT) AS seq, rule FROM stored
    UNION ALL
    SELECT DISTINCT tagName, seq, rule FROM rule_changes
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tagName ORDER BY seq DESC, rule DESC) AS rn FROM writes
)
SELECT tagName, rule, seq FROM ranked WHERE rn = 1
