SELECT
    e.event_id, e.event_name, c.event_name IS NOT NULL AS in_catalog, c.category, c.priority,
    string_split(c.platforms, '|') AS platforms, c.owner_team, c.added_version, c.deprecated
FROM app_events AS e
LEFT JOIN event_catalog AS c ON c.event_name = e.event_name
