-- The 100 most loyal known donors.
WITH c AS ({{current_donations}}),
per AS (
    SELECT usuario_key, count(DISTINCT date_trunc('month', donation_date)) AS active_months, count(*) AS donations,
           CAST(coalesce(sum(donation_amount), 0) AS DECIMAL(20, 2)) AS amount
    FROM c WHERE usuario_key <> '-1' GROUP BY usuario_key
)
SELECT CAST(row_number() OVER (ORDER BY active_months DESC, donations DESC, amount DESC, usuario_key) AS INTEGER) AS rank,
       usuario_key, CAST(active_months AS BIGINT) AS active_months, CAST(donations AS BIGINT) AS donations, amount
FROM per
ORDER BY rank
LIMIT 100
