-- uses: event_rows, backend_ids
WITH logged AS (
    SELECT event_name, event_date, count(*) AS n FROM event_rows WHERE is_conversion GROUP BY ALL
),
confirmed AS (
    SELECT event_name, make_timestamp(confirmed_micros)::DATE AS event_date, count(*) AS n
    FROM backend_ids
    WHERE confirmed_micros IS NOT NULL
    GROUP BY ALL
),
signals AS (
    SELECT
        if(event_name = 'claim_submitted', 'claim_count', 'payment_count') AS signal, event_date,
        coalesce(logged.n, 0) AS analytics_count, coalesce(confirmed.n, 0) AS backend_count,
        100 * abs(analytics_count - backend_count) / confirmed.n AS value_pct,
        100 * abs(analytics_count - backend_count) < if(signal = 'claim_count', 1, 2) * backend_count AS passed
    FROM logged
    FULL JOIN confirmed USING (event_name, event_date)
    UNION ALL
    SELECT
        'transaction_match', event_date, count(DISTINCT e.transaction_id) AS sent,
        count(DISTINCT b.transaction_id) AS found, 100 * found / sent, 100 * found > 99 * sent
    FROM event_rows AS e
    LEFT JOIN backend_payments AS b ON b.transaction_id = e.transaction_id
    WHERE event_name = 'payment_completed' AND e.transaction_id <> ''
    GROUP BY event_date
)
SELECT *, if(passed, NULL, 'P0') AS priority FROM signals
