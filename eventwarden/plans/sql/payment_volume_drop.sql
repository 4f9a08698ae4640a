-- uses: event_rows
WITH calendar AS (
    SELECT unnest(generate_series(min(shard_date) + 7, DATE '2026-03-15', INTERVAL 1 DAY))::DATE AS day
    FROM event_rows
),
counts AS (
    SELECT day, count(*) FILTER (event_date = day) AS payments, count(*) FILTER (event_date < day) AS week
    FROM calendar
    LEFT JOIN (FROM event_rows WHERE event_name = 'payment_completed' AND shard_age > 0)
        ON event_date BETWEEN day - 7 AND day
    GROUP BY day
)
SELECT
    day AS event_date, payments, week / 7 AS avg_7d,
    100 * (week - 7 * payments) / nullif(week, 0) AS drop_pct,
    700 * payments < 85 * week AS p0_review
FROM counts
