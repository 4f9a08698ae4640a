-- uses: event_rows
WITH movements AS (
    SELECT *, event_name = 'payment_completed' AS is_payment
    FROM event_rows
    WHERE event_name IN ('payment_completed', 'payment_refunded') AND transaction_id <> ''
    QUALIFY row_number() OVER (PARTITION BY event_name, transaction_id ORDER BY ts, event_id) = 1
)
SELECT
    event_date, platform, currency,
    count(*) FILTER (is_payment) AS payments, count(*) FILTER (NOT is_payment) AS refunds,
    coalesce(sum(amount) FILTER (is_payment), 0)::DECIMAL(28, 2) AS gross_amount,
    coalesce(sum(amount) FILTER (NOT is_payment), 0)::DECIMAL(28, 2) AS refunded_amount,
    (gross_amount - refunded_amount)::DECIMAL(28, 2) AS net_amount
FROM movements
GROUP BY 1, 2, 3
