-- uses: event_rows
SELECT
    e.event_name, e.platform, if(c.event_name IS NULL, 'not_in_catalog', 'wrong_platform') AS reason,
    count(*) AS events, count(DISTINCT nullif(device, '')) AS devices,
    min(shard_date) AS first_shard, max(shard_date) AS last_shard
FROM event_rows AS e
LEFT JOIN event_catalog AS c ON c.event_name = e.event_name
WHERE coalesce(e.event_name, '') NOT IN ('user_engagement', 'os_update', 'app_update')
    AND list_contains(string_split(upper(c.platforms), '|'), e.os) IS NOT TRUE
GROUP BY ALL
