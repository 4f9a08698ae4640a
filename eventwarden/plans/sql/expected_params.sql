-- Every event with each definition that applies to it, and how its first entry for that key fares.
-- uses: unique_events, applicable_definitions
SELECT
    e.event_id, d.param, d.required,
    [p.value FOR p IN e.event_params IF p.key = d.param][1] AS sent,
    coalesce(sent['string_value'], '') = '' AND sent['int_value'] IS NULL AND sent['double_value'] IS NULL AS is_absent,
    coalesce(NOT list_contains(d.allowed, sent['string_value']), false) AS is_unlisted
FROM unique_events AS e
JOIN applicable_definitions AS d USING (event_name)
