-- Per known donor: first and last gift, counts, amounts, campaigns and mean gap.
WITH c AS ({{current_donations}})
SELECT usuario_key, min(donation_date) AS first_donation_date, max(donation_date) AS last_donation_date,
       CAST(count(*) AS BIGINT) AS donations,
       CAST(coalesce(sum(donation_amount), 0) AS DECIMAL(20, 2)) AS total_amount,
       CASE WHEN count(donation_amount) > 0 THEN CAST(coalesce(sum(donation_amount), 0) AS DOUBLE) / count(donation_amount) END AS mean_amount,
       CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns,
       CASE WHEN count(*) > 1 THEN CAST(date_diff('day', min(donation_date), max(donation_date)) AS DOUBLE) / (count(*) - 1) END AS mean_gap_days
FROM c WHERE usuario_key <> '-1'
GROUP BY usuario_key
