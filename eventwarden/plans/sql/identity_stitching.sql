-- uses: event_rows
WITH RECURSIVE links AS (
    SELECT DISTINCT device, user_id
    FROM event_rows
    WHERE device <> '' AND user_id <> '' AND user_id IN (SELECT user_id FROM crm_users)
),
reachable(origin, device) AS (
    SELECT DISTINCT device, device FROM event_rows WHERE device <> ''
    UNION
    SELECT r.origin, onward.device
    FROM reachable AS r
    JOIN links AS own ON own.device = r.device
    JOIN links AS onward ON onward.user_id = own.user_id
)
SELECT
    origin AS user_pseudo_id, min(device) AS group_id, count(DISTINCT device) AS group_devices,
    count(DISTINCT user_id) AS group_accounts
FROM reachable
LEFT JOIN links USING (device)
GROUP BY origin
