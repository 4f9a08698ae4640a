-- uses: event_rows
WITH volumes AS (
    SELECT
        event_name,
        count(*) FILTER (os = 'IOS' AND event_date BETWEEN '2026-02-07' AND '2026-03-08') AS base_ios,
        count(*) FILTER (os = 'ANDROID' AND event_date BETWEEN '2026-02-07' AND '2026-03-08') AS base_android,
        count(*) FILTER (os = 'IOS' AND event_date > '2026-03-08') AS recent_ios,
        count(*) FILTER (os = 'ANDROID' AND event_date > '2026-03-08') AS recent_android
    FROM event_rows
    WHERE shard_age BETWEEN 1 AND 37 AND event_name NOT IN ('user_engagement', 'os_update', 'app_update')
    GROUP BY ALL
)
SELECT
    *,
    base_ios / base_android AS base_ratio,
    recent_ios / nullif(recent_android, 0) AS recent_ratio,
    100 * abs(recent_ios * base_android - base_ios * recent_android) / nullif(base_ios * recent_android, 0)
        AS deviation_pct
FROM volumes
WHERE base_android > 0 AND base_ios + base_android > 200 AND recent_ios + recent_android > 0
