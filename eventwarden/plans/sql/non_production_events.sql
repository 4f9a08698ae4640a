-- uses: event_rows
SELECT
    event_date, platform, app_version, environment, count(*) AS events,
    count(DISTINCT nullif(device, '')) AS devices, count(*) FILTER (is_conversion) AS conversions
FROM event_rows
WHERE environment IN ('debug', 'staging')
GROUP BY ALL
