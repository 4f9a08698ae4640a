-- uses: event_rows
SELECT
    event_date, event_name, count(*) FILTER (os = 'IOS') AS ios, count(*) FILTER (os = 'ANDROID') AS android,
    count(*) - ios - android AS other_platforms
FROM event_rows
WHERE shard_age BETWEEN 1 AND 37
GROUP BY 1, 2
