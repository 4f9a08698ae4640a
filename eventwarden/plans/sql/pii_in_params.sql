-- uses: defined_entries
SELECT event_name, param, kind, count(*) AS entries, min(shard_date) AS first_shard, max(shard_date) AS last_shard
FROM defined_entries, (VALUES ('denied_key'), ('email'), ('phone')) AS kinds(kind)
WHERE as_string <> '' AND CASE kind
    WHEN 'denied_key' THEN lower(param) IN ('name', 'full_name', 'email', 'phone', 'address', 'query', 'search_query')
    WHEN 'email' THEN regexp_matches(as_string, '[[:alnum:]]@[[:alnum:].-]+[.][[:alpha:]][[:alpha:]]')
    ELSE regexp_matches(as_string, '[+](\d[ -]?){7}\d')
END
GROUP BY ALL
