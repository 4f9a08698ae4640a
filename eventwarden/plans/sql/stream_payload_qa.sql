-- uses: expected_params
SELECT
    event_timestamp - (event_timestamp % 1800000000 + 1800000000) % 1800000000 AS window_start_micros,
    count(*) AS events,
    count(*) FILTER (
        c.event_name IS NULL AND coalesce(e.event_name, '') NOT IN ('user_engagement', 'os_update', 'app_update')
    ) AS unapproved,
    count(*) FILTER (NOT regexp_full_match(e.event_name, '[a-z0-9_]*')) AS not_snake_case,
    count(*) FILTER (c.deprecated) AS deprecated,
    count(*) FILTER (lacks_value) AS missing_required,
    count(*) FILTER (has_unlisted) AS bad_enum
FROM app_events AS e
LEFT JOIN event_catalog AS c ON c.event_name = e.event_name
LEFT JOIN (
    SELECT event_id, bool_or(required AND is_absent) AS lacks_value, bool_or(is_unlisted) AS has_unlisted
    FROM expected_params
    GROUP BY event_id
) USING (event_id)
GROUP BY 1
