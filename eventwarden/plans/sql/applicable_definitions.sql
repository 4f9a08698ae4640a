-- For every event name in the log, its own definitions and the universal ones it inherits.
-- uses: event_rows
SELECT names.event_name, d.* EXCLUDE (event_name)
FROM (SELECT DISTINCT event_name, is_custom FROM event_rows) AS names
JOIN param_dictionary AS d
    ON d.event_name = names.event_name OR (d.event_name IS NULL AND names.is_custom)
QUALIFY row_number() OVER (PARTITION BY names.event_name, d.param ORDER BY d.event_name NULLS LAST) = 1
