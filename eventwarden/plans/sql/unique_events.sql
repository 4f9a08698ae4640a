-- Every event once, redeliveries removed.
-- uses: event_rows
SELECT * FROM event_rows QUALIFY row_number() OVER (PARTITION BY event_id) = 1
