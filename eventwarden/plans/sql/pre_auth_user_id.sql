-- uses: event_rows
SELECT event_name, platform, app_version, count(*) AS total, count(user_id) AS leaks, 100 * leaks / total AS leak_pct
FROM event_rows
WHERE event_name IN ('signup_started', 'login_started')
GROUP BY 1, 2, 3
HAVING leaks > 0
