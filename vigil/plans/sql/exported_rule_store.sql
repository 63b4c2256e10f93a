-- The store's key-value content after the rule writes.
WITH stored AS (
    SELECT s.tagName, CAST(0 AS BIGINT) AS seq, s.rule, r.key, r.value
    FROM ({stored_rules}) s JOIN rule_store r ON r.key = 'rule:' || s.tagName
),
writes AS (
    SELECT * FROM stored
    UNION ALL
    SELECT DISTINCT tagName, seq, rule, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM rule_changes
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tagName ORDER BY seq DESC) AS rn FROM writes
)
SELECT key, value FROM rule_store WHERE NOT starts_with(key, 'rule:')
UNION ALL
SELECT coalesce(key, 'rule:' || tagName) AS key,
       CASE WHEN seq = 0 THEN value ELSE CAST(to_json(rule) AS VARCHAR) END AS value
FROM ranked WHERE rn = 1
