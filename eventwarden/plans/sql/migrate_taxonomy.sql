WITH renaming AS (
    SELECT MAP {'uid': 'user_id', 'txn': 'transaction_id', 'step': 'step_index', 'notif_id': 'campaign_id'}
        AS successors
),
migrated AS (
    SELECT
        event_id, event_name,
        [
            {'key': coalesce(successors[p.key], p.key), 'value': p.value}
            FOR p IN event_params
            IF NOT coalesce(list_contains(sent_keys, successors[p.key]), false)
        ] AS params
    FROM (SELECT *, [p.key FOR p IN event_params] AS sent_keys FROM app_events), renaming
)
SELECT
    event_id, m.event_name AS original_name, coalesce(c.replaced_by, m.event_name) AS event_name,
    [p.key FOR p IN params] AS param_keys,
    [p.value.string_value FOR p IN params IF p.key = 'user_id'][1] AS user_id,
    [p.value.string_value FOR p IN params IF p.key = 'transaction_id'][1] AS transaction_id,
    [p.value.int_value FOR p IN params IF p.key = 'step_index'][1] AS step_index,
    [p.value.string_value FOR p IN params IF p.key = 'campaign_id'][1] AS campaign_id
FROM migrated AS m
LEFT JOIN event_catalog AS c ON c.event_name = m.event_name
