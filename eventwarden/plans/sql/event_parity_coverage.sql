-- uses: event_rows
WITH arrivals AS (
    SELECT
        event_name, priority, count(*) FILTER (os = 'IOS') AS ios_events,
        count(*) FILTER (os = 'ANDROID') AS android_events
    FROM event_catalog
    LEFT JOIN event_rows USING (event_name)
    WHERE NOT deprecated AND priority IN ('P0', 'P1')
        AND list_has_all(string_split(upper(platforms), '|'), ['IOS', 'ANDROID'])
    GROUP BY ALL
)
SELECT
    *,
    if(ios_events > 0, if(android_events > 0, 'both', 'ios_only'), if(android_events > 0, 'android_only', 'neither'))
        AS seen_on,
    100 * count(*) FILTER (ios_events > 0 AND android_events > 0) OVER () / count(*) OVER () AS coverage_pct
FROM arrivals
