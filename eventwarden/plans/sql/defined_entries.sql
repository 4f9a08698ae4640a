-- Every entry of every parameter list, with the definition that applies to it.
-- uses: event_rows, applicable_definitions
SELECT
    e.event_name, e.platform, e.os, e.shard_date,
    e.entry.key AS param,
    e.entry.value.string_value AS as_string,
    e.entry.value.int_value AS as_integer,
    e.entry.value.double_value AS as_float,
    d.value_type, d.allowed, d.min_value, d.max_value
FROM (SELECT event_name, platform, os, shard_date, unnest(event_params) AS entry FROM event_rows) AS e
LEFT JOIN applicable_definitions AS d ON d.event_name = e.event_name AND d.param = e.entry.key
