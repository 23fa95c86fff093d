-- Gifts and money per payment method and month, with the method's share of the month's money.
WITH c AS ({{current_donations}}),
per AS (
    SELECT date_trunc('month', donation_date)::DATE AS month, payment_method, count(*) AS donations,
           CAST(coalesce(sum(donation_amount), 0) AS DECIMAL(20, 2)) AS amount
    FROM c GROUP BY 1, 2
)
SELECT month, payment_method, CAST(donations AS BIGINT) AS donations, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY month) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY month) AS DOUBLE) END AS share_of_amount
FROM per
