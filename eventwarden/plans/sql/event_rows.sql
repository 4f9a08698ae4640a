-- Every row of the export, with its date, its age in shards and the parameters that jobs read.
SELECT
    event_id, event_name, platform, shard_date, event_params,
    event_timestamp AS ts,
    user_pseudo_id AS device,
    upper(platform) AS os,
    app_info.version AS app_version,
    app_events.device.operating_system AS operating_system,
    make_timestamp(event_timestamp)::DATE AS event_date,
    DATE '2026-03-16' - shard_date AS shard_age,
    coalesce(event_name NOT IN (
        'first_open', 'app_open', 'session_start', 'screen_view', 'consent_granted', 'consent_declined'
    ), false) AS is_custom,
    [p.value.string_value FOR p IN event_params IF p.key = 'session_id'][1] AS session_id,
    [p.value.string_value FOR p IN event_params IF p.key = 'user_id'][1] AS user_id,
    [p.value.string_value FOR p IN event_params IF p.key = 'environment'][1] AS environment,
    [p.value.string_value FOR p IN event_params IF p.key = 'claim_id'][1] AS claim_id,
    [p.value.string_value FOR p IN event_params IF p.key = 'claim_type'][1] AS claim_type,
    [p.value.string_value FOR p IN event_params IF p.key = 'transaction_id'][1] AS transaction_id,
    [p.value.string_value FOR p IN event_params IF p.key = 'currency'][1] AS currency,
    [p.value.int_value FOR p IN event_params IF p.key = 'step_index'][1] AS step_index,
    [p.value FOR p IN event_params IF p.key = 'amount'][1] AS sent_amount,
    TRY_CAST(
        coalesce(sent_amount['double_value']::VARCHAR, sent_amount['int_value']::VARCHAR) AS DECIMAL(18, 2)
    ) AS amount,
    if(event_name = 'payment_completed', transaction_id, if(event_name = 'claim_submitted', claim_id, NULL))
        AS business_key,
    coalesce(event_name IN ('payment_completed', 'claim_submitted'), false) AS is_conversion
FROM app_events
