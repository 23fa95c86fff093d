-- Hourly totals per campaign over the current donations.
WITH c AS ({{current_donations}})
SELECT date_trunc('hour', donation_at) AS window_start, campaign_id, CAST(count(*) AS BIGINT) AS donations,
       CAST(coalesce(sum(donation_amount), 0) AS DECIMAL(20, 2)) AS amount
FROM c WHERE donation_at IS NOT NULL GROUP BY 1, 2
