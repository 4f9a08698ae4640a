-- uses: defined_entries
SELECT
    param, as_string AS param_value, count(*) AS entries,
    (sum(count(*)) OVER (PARTITION BY param))::BIGINT AS param_entries
FROM defined_entries
WHERE param IS NOT NULL AND as_string IS NOT NULL
GROUP BY 1, 2
QUALIFY entries >= greatest(10, param_entries / 1000)
