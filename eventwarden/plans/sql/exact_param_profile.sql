-- The true figures, which the job's sketches equal for up to a few thousand values.
-- uses: defined_entries
WITH profiles AS (
    SELECT
        event_name, param, count(*) AS entries, count(as_string) AS string_entries,
        count(as_integer) AS int_entries, count(as_float) AS double_entries,
        count(DISTINCT as_string) AS distinct_strings,
        list_sort(list(coalesce(as_float, as_integer)) FILTER (NOT isnan(coalesce(as_float, as_integer)))) AS numbers
    FROM defined_entries
    GROUP BY ALL
)
SELECT
    * EXCLUDE (numbers),
    numbers[(50 * len(numbers) + 99) // 100] AS p50_number, numbers[(99 * len(numbers) + 99) // 100] AS p99_number
FROM profiles
