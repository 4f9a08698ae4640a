-- uses: defined_entries
WITH keys AS (
    SELECT
        *, MAP {'uid': 'user_id', 'txn': 'transaction_id', 'step': 'step_index', 'notif_id': 'campaign_id'}[param]
            AS replaced_by
    FROM defined_entries
)
SELECT
    event_name, param,
    CASE
        WHEN regexp_full_match(param, '[a-z0-9_]+') IS NOT TRUE THEN 'not_snake_case'
        WHEN replaced_by IS NOT NULL THEN 'deprecated'
        WHEN value_type IS NULL THEN 'undocumented'
    END AS problem,
    replaced_by, count(*) AS entries
FROM keys
WHERE problem IS NOT NULL
GROUP BY ALL
