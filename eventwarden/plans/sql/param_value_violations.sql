-- uses: defined_entries
WITH tested AS (
    SELECT
        *,
        CASE value_type WHEN 'integer' THEN as_integer WHEN 'float' THEN as_float END AS number,
        CASE
            WHEN value_type = 'string' AND NOT list_contains(allowed, as_string) THEN 'not_allowed'
            WHEN isnan(number) THEN 'not_a_number'
            WHEN number < min_value THEN 'below_min'
            WHEN number > max_value THEN 'above_max'
        END AS problem
    FROM defined_entries
)
SELECT event_name, param, problem, if(value_type = 'string', as_string, NULL) AS bad_value, count(*) AS entries
FROM tested
WHERE problem IS NOT NULL
GROUP BY ALL
