-- uses: event_rows
WITH sessions AS (
    SELECT
        first(os ORDER BY ts, event_id) AS platform,
        first(app_version ORDER BY ts, event_id) AS app_version,
        list(event_name) AS names,
        max(ts) FILTER (event_name = 'payment_completed') > min(ts) FILTER (event_name = 'payment_failed') AS recovered
    FROM event_rows
    WHERE device <> '' AND session_id <> ''
        AND event_name IN ('purchase_initiated', 'payment_method_selected', 'payment_failed', 'payment_completed')
    GROUP BY device, session_id
)
SELECT
    platform, app_version, count(*) AS sessions,
    count(*) FILTER ('purchase_initiated' IN names) AS initiated,
    count(*) FILTER ('payment_method_selected' IN names) AS method_selected,
    count(*) FILTER ('payment_failed' IN names) AS failed,
    count(*) FILTER ('payment_completed' IN names) AS completed,
    count(*) FILTER (recovered) AS recovered,
    count(*) FILTER ('payment_completed' IN names AND NOT 'purchase_initiated' IN names) AS completed_uninitiated
FROM sessions
GROUP BY 1, 2
