-- Active donors per first-gift cohort month and months since.
WITH c AS ({{current_donations}}),
dm AS (SELECT DISTINCT usuario_key, date_trunc('month', donation_date)::DATE AS month FROM c
       WHERE usuario_key <> '-1' AND donation_date IS NOT NULL),
coh AS (SELECT *, min(month) OVER (PARTITION BY usuario_key) AS cohort_month FROM dm),
act AS (
    SELECT cohort_month, CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS months_since,
           count(*) AS active_donors
    FROM coh GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, CAST(a.active_donors AS BIGINT) AS active_donors, CAST(s.active_donors AS BIGINT) AS cohort_size,
       CAST(a.active_donors AS DOUBLE) / s.active_donors AS retention
FROM act a JOIN act s ON a.cohort_month = s.cohort_month AND s.months_since = 0
