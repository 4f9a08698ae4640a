-- The first dated success of each transaction.
SELECT *
FROM backend_payments
WHERE transaction_id <> '' AND status = 'succeeded' AND confirmed_micros IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY confirmed_micros, amount NULLS LAST, currency NULLS LAST
) = 1
