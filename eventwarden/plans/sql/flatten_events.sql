-- uses: event_rows
SELECT
    event_id, event_date, event_name, device AS user_pseudo_id, platform, operating_system, app_version,
    if(regexp_full_match(pieces[1], '[0-9]{1,18}'), TRY_CAST(pieces[1] AS BIGINT), NULL) AS version_major,
    if(regexp_full_match(pieces[2], '[0-9]{1,18}'), TRY_CAST(pieces[2] AS BIGINT), NULL) AS version_minor,
    pieces[1] || '.' || pieces[2] AS major_minor,
    session_id, user_id, step_index, amount, business_key
FROM (SELECT *, string_split(app_version, '.') AS pieces FROM event_rows)
