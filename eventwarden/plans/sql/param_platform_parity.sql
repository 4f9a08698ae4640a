-- uses: event_rows, defined_entries
WITH compared AS (
    SELECT *, count(DISTINCT os) OVER (PARTITION BY event_name, param) = 2 AS key_on_both
    FROM defined_entries
    WHERE os IN ('IOS', 'ANDROID') AND param IS NOT NULL AND event_name IN (
        SELECT event_name FROM event_rows WHERE os = 'IOS'
        INTERSECT
        SELECT event_name FROM event_rows WHERE os = 'ANDROID'
    )
)
SELECT event_name, param, if(key_on_both, as_string, NULL) AS param_value, min(os) AS only_on, count(*) AS entries
FROM compared
WHERE NOT key_on_both OR (allowed IS NOT NULL AND as_string IS NOT NULL)
GROUP BY 1, 2, 3
HAVING min(os) = max(os)
