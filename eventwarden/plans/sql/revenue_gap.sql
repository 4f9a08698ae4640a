-- uses: payment_facts, settled_payments
SELECT
    grain, if(grain = 'day', day, date_trunc('month', day))::DATE AS period_start, currency,
    coalesce(sum(amount) FILTER (side = 'analytics'), 0)::DECIMAL(28, 2) AS analytics_amount,
    coalesce(sum(amount) FILTER (side = 'backend'), 0)::DECIMAL(28, 2) AS backend_amount,
    abs(analytics_amount - backend_amount)::DECIMAL(28, 2) AS gap_amount,
    100 * gap_amount::DOUBLE / nullif(abs(backend_amount)::DOUBLE, 0) AS gap_pct
FROM (
    SELECT 'analytics', event_date, currency, amount FROM payment_facts
    UNION ALL
    SELECT 'backend', make_timestamp(confirmed_micros)::DATE, currency, amount FROM settled_payments
) AS amounts(side, day, currency, amount), (VALUES ('day'), ('month')) AS grains(grain)
GROUP BY 1, 2, 3
