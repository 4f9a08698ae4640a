-- uses: alert_history_backfill
WITH days AS (
    SELECT
        *, lag(event_date) OVER (PARTITION BY check_id, event_name, platform ORDER BY event_date) AS day_before
    FROM (SELECT DISTINCT check_id, event_name, platform, priority, event_date FROM alert_history_backfill)
    WHERE event_date <= '2026-03-16'
),
streaks AS (
    SELECT
        *,
        max(if(day_before = event_date - 1, NULL, event_date))
            OVER (PARTITION BY check_id, event_name, platform ORDER BY event_date) AS first_date
    FROM days
)
SELECT
    check_id, event_name, platform, priority, first_date, max(event_date) AS last_date, count(*) AS days,
    last_date >= '2026-03-15' AS is_open, count(*) > if(priority = 'P0', 1, 7) AS is_overdue
FROM streaks
GROUP BY 1, 2, 3, 4, 5
