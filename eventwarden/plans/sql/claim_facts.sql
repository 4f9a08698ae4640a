-- uses: unique_events
SELECT
    claim_id, event_id, event_name AS source_name, ts AS event_timestamp, event_date, device AS user_pseudo_id,
    user_id, platform, app_version, claim_type,
    [p.value.string_value FOR p IN event_params IF p.key = 'has_documents'][1] AS has_documents,
    count(*) OVER (PARTITION BY claim_id) AS firings
FROM unique_events
WHERE event_name IN ('claim_submitted', 'submit_claim') AND claim_id <> ''
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ts, event_id) = 1
