-- The rows that each release sent in its first 48 hours.
-- uses: event_rows
SELECT *
FROM event_rows
JOIN app_releases USING (app_version)
WHERE ts >= rollout_micros AND ts < rollout_micros + 48 * 3600000000
