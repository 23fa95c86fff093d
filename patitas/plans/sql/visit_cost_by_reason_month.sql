-- Veterinary spend by reason and month over the current visits.
WITH v AS ({{stage_visits}})
SELECT motivo_visita, date_trunc('month', fecha_visita)::DATE AS month,
       CAST(count(*) AS BIGINT) AS visits,
       CAST(count(coste_visita) AS BIGINT) AS costed_visits,
       CAST(coalesce(sum(coste_visita), 0) AS DECIMAL(20, 2)) AS total_cost,
       CASE WHEN count(coste_visita) > 0 THEN CAST(sum(coste_visita) AS DOUBLE) / count(coste_visita) END AS mean_cost
FROM v WHERE fecha_visita IS NOT NULL
GROUP BY 1, 2
