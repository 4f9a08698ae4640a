-- uses: event_rows
WITH findings AS (
    SELECT *, regexp_extract(fix_version, '^v?(\d{1,9}\.\d{1,9})(\.|$)', 1) AS number FROM audit_findings
),
traffic AS (
    SELECT *, regexp_extract(app_version, '^(\d{1,9}\.\d{1,9})(\.|$)', 1) AS number FROM event_rows
),
matched AS (
    SELECT
        finding_id, f.event_name, device,
        CASE
            WHEN event_id IS NULL THEN NULL
            WHEN coalesce(t.number, '') = '' THEN 'unknown'
            WHEN string_split(t.number, '.')::INTEGER[] >= string_split(nullif(f.number, ''), '.')::INTEGER[] THEN 'after'
            ELSE 'before'
        END AS era
    FROM findings AS f
    LEFT JOIN traffic AS t
        ON t.event_name = f.event_name
        AND if(f.platform = 'both', t.os IN ('IOS', 'ANDROID'), t.os = upper(f.platform))
)
SELECT
    finding_id, event_name,
    count(*) FILTER (era = 'before') AS before_fix, count(*) FILTER (era = 'after') AS after_fix,
    count(*) FILTER (era = 'unknown') AS unknown_version,
    count(DISTINCT device) FILTER (era = 'before' AND device <> '') AS exposed_devices
FROM matched
GROUP BY ALL
