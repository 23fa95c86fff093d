-- Daily and cumulative money per campaign with the share of budget reached.
WITH c AS ({{current_donations}}),
camp AS ({{dim_campaigns}}),
daily AS (
    SELECT campaign_id, campana_key, donation_date AS day, count(*) AS daily_donations,
           CAST(coalesce(sum(donation_amount), 0) AS DECIMAL(20, 2)) AS daily_amount
    FROM c WHERE campaign_id IS NOT NULL GROUP BY 1, 2, 3
), running AS (
    SELECT *, CAST(sum(daily_amount) OVER (PARTITION BY campaign_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20, 2)) AS cumulative_amount
    FROM daily
)
SELECT r.campaign_id, r.day, CAST(r.daily_donations AS BIGINT) AS daily_donations, r.daily_amount, r.cumulative_amount,
       CASE WHEN k.campaign_budget IS NOT NULL AND k.campaign_budget <> 0 THEN CAST(r.cumulative_amount AS DOUBLE) / k.campaign_budget END AS budget_share
FROM running r LEFT JOIN camp k ON r.campana_key = k.dim_campana_key
