-- uses: event_rows
SELECT
    event_date, platform, count(*) AS logins, count(*) FILTER (user_id <> '') AS identified,
    count(*) FILTER (user_id <> '' AND user_id IN (SELECT user_id FROM crm_users)) AS matched,
    100 * matched / logins AS match_rate_pct
FROM event_rows
WHERE event_name = 'login_success'
GROUP BY 1, 2
