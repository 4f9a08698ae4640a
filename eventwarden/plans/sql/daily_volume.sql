-- uses: event_rows
WITH days AS (
    SELECT
        event_date, platform, event_name, count(*) AS daily_count,
        list(count(*)) OVER (PARTITION BY platform, event_name ORDER BY event_date)[:-2][-7:] AS earlier
    FROM event_rows
    WHERE shard_age BETWEEN 1 AND 37 AND event_name IS NOT NULL
    GROUP BY 1, 2, 3
),
moments AS (
    SELECT
        *, len(earlier) AS n, list_sum(earlier) AS total,
        sqrt(n * list_sum([x * x FOR x IN earlier]) - total * total) AS spread
    FROM days
)
SELECT
    event_date, platform, event_name, daily_count,
    total / n AS rolling_avg, spread / n AS rolling_stddev,
    (n * daily_count - total) / nullif(spread, 0) AS z_score,
    earlier[-1] AS previous_count,
    100 * (daily_count - previous_count) / previous_count AS dod_change_pct
FROM moments
