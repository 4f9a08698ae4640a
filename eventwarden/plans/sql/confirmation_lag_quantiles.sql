-- The percentiles are exact here, as the job's sketch is for up to a few thousand events.
-- uses: unique_events, backend_ids
WITH builds AS (
    SELECT
        event_name, platform, app_version, count(*) AS events, count(*) FILTER (ts < confirmed_micros) AS early_events,
        list_sort(list((ts - confirmed_micros) / 1000000)) AS lags
    FROM unique_events
    JOIN backend_ids USING (event_name, business_key)
    WHERE confirmed_micros IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (lags), lags[(events + 9) // 10] AS p10_seconds, lags[(5 * events + 9) // 10] AS p50_seconds,
    lags[(9 * events + 9) // 10] AS p90_seconds
FROM builds
