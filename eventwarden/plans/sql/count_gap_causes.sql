-- uses: event_rows, backend_ids
WITH records AS (
    SELECT event_name, business_key, make_timestamp(confirmed_micros)::DATE AS confirmed_on, true AS is_known
    FROM backend_ids
),
logged AS (
    SELECT
        event_name, business_key, event_date,
        CASE
            WHEN row_number() OVER (PARTITION BY event_id) > 1 THEN 'redelivered'
            WHEN coalesce(business_key, '') = '' THEN 'missing_key'
            WHEN rank() OVER (PARTITION BY event_name, business_key ORDER BY ts, event_id) > 1 THEN 'fired_again'
            WHEN is_known IS NULL THEN 'unknown'
            WHEN confirmed_on IS NULL THEN 'unconfirmed'
            WHEN confirmed_on <> event_date THEN 'other_day'
        END AS cause
    FROM event_rows
    LEFT JOIN records USING (event_name, business_key)
    WHERE is_conversion
),
sides AS (
    SELECT event_name, event_date, true AS in_log, cause FROM logged
    UNION ALL
    SELECT
        event_name, confirmed_on, false,
        CASE WHEN count(event_date) = 0 THEN 'never_logged' WHEN min(event_date) <> confirmed_on THEN 'other_day' END
    FROM records
    LEFT JOIN logged USING (event_name, business_key)
    WHERE confirmed_on IS NOT NULL
    GROUP BY event_name, business_key, confirmed_on
)
SELECT
    event_name, event_date,
    count(*) FILTER (in_log) AS analytics_count,
    count(*) FILTER (cause = 'redelivered') AS redelivered,
    count(*) FILTER (cause = 'missing_key') AS missing_key,
    count(*) FILTER (cause = 'fired_again') AS fired_again,
    count(*) FILTER (cause = 'unknown') AS unknown,
    count(*) FILTER (cause = 'unconfirmed') AS unconfirmed,
    count(*) FILTER (cause = 'other_day' AND in_log) AS confirmed_other_day,
    count(*) FILTER (cause = 'other_day' AND NOT in_log) AS logged_other_day,
    count(*) FILTER (cause = 'never_logged') AS never_logged,
    count(*) FILTER (NOT in_log) AS backend_count
FROM sides
GROUP BY ALL
