-- One rule per 'rule:' key of the store, its JSON string literal decoded.
SELECT substr(key, 6) AS tagName,
       CASE WHEN regexp_full_match(value, '[ \t\n\r]*"([^"\\\x00-\x1f]|\\(["\\/bfnrt]|u[0-9a-fA-F]{4}))*"[ \t\n\r]*')
            THEN value::JSON ->> '$' END AS rule
FROM rule_store
WHERE starts_with(key, 'rule:')
