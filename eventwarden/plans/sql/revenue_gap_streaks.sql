-- uses: revenue_gap
WITH breaches AS (
    SELECT *, lag(period_start) OVER (PARTITION BY currency ORDER BY period_start) AS breach_before
    FROM revenue_gap
    WHERE grain = 'day' AND 50 * gap_amount > abs(backend_amount)
),
runs AS (
    SELECT
        *,
        max(if(breach_before = period_start - 1, NULL, period_start)) OVER (PARTITION BY currency ORDER BY period_start)
            AS start_date
    FROM breaches
)
SELECT
    currency, start_date, max(period_start) AS end_date,
    count(*) AS days, sum(gap_amount)::DECIMAL(28, 2) AS gap_amount
FROM runs
GROUP BY 1, 2
HAVING count(*) >= 3
