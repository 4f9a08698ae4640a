-- uses: event_rows, consent_state
WITH first_tracked AS (
    FROM event_rows
    WHERE is_custom AND device <> '' AND session_id <> ''
    QUALIFY row_number() OVER (PARTITION BY device, session_id ORDER BY ts, event_id) = 1
)
SELECT
    event_date, platform, count(*) AS sessions,
    count(choice_micros) AS covered, 100 * covered / sessions AS coverage_pct
FROM first_tracked
JOIN consent_state USING (event_id)
GROUP BY 1, 2
