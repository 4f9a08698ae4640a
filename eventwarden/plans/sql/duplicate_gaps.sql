-- uses: unique_events
SELECT
    event_id, event_name, business_key,
    lag(event_id) OVER firings AS previous_event_id,
    ts - lag(ts) OVER firings AS gap_micros,
    if(gap_micros < 1000000, 'callback_race', if(gap_micros > 30000000, 'retry', 'double_tap')) AS cause
FROM unique_events
WHERE business_key <> ''
WINDOW firings AS (PARTITION BY event_name, business_key ORDER BY ts, event_id)
QUALIFY previous_event_id IS NOT NULL
