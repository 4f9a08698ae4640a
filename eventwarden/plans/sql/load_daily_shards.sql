-- uses: event_rows
SELECT
    shard_date, event_date, (shard_date - event_date)::INTEGER AS lag_days, count(*) AS row_count,
    count(DISTINCT event_id) AS distinct_events, coalesce(sum(len(event_params)), 0)::BIGINT AS param_entries
FROM event_rows
WHERE shard_age BETWEEN 1 AND 37
GROUP BY ALL
