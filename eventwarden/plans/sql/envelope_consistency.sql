-- uses: event_rows
SELECT
    platform, app_version, count(*) AS events,
    count(*) FILTER (upper([p.value.string_value FOR p IN event_params IF p.key = 'platform'][1]) <> os)
        AS platform_mismatches,
    count(*) FILTER (upper(operating_system) <> os) AS os_mismatches,
    count(*) FILTER ([p.value.string_value FOR p IN event_params IF p.key = 'app_version'][1] <> app_version)
        AS version_mismatches
FROM event_rows
GROUP BY 1, 2
