-- uses: defined_entries
WITH slotted AS (
    SELECT
        *,
        list_where(
            ['string', 'integer', 'float'], [as_string IS NOT NULL, as_integer IS NOT NULL, as_float IS NOT NULL]
        ) AS filled
    FROM defined_entries
)
SELECT event_name, platform, param, filled[1] AS found_type, value_type AS declared_type, count(*) AS entries
FROM slotted
WHERE len(filled) > 0 AND NOT list_contains(filled, value_type)
GROUP BY ALL
