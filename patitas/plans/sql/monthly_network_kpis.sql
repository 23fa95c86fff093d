-- Network-wide monthly indicators from 2024-01 to 2026-06.
WITH cm AS ({{current_movements}}),
v AS ({{stage_visits}}),
c AS ({{current_donations}}),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2024-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(m)),
moves AS (
    SELECT date_trunc('month', fecha_evento)::DATE AS month,
           count(*) FILTER (WHERE tipo_evento = 'ENTRADA') AS intakes,
           count(*) FILTER (WHERE is_adoption) AS adoptions,
           count(*) FILTER (WHERE tipo_evento = 'SALIDA' AND NOT is_adoption) AS other_exits,
           count(*) FILTER (WHERE tipo_evento = 'TRASLADO') AS transfers
    FROM cm GROUP BY 1
), vis AS (
    SELECT date_trunc('month', fecha_visita)::DATE AS month, count(*) AS visits, sum(coste_visita) AS visit_cost FROM v GROUP BY 1
), gifts AS (
    SELECT date_trunc('month', donation_at)::DATE AS month, count(*) AS donations, count(DISTINCT user_id) AS donors,
           sum(donation_amount) AS amount
    FROM c GROUP BY 1
)
SELECT months.month,
       CAST(coalesce(intakes, 0) AS BIGINT) AS intakes, CAST(coalesce(adoptions, 0) AS BIGINT) AS adoptions,
       CAST(coalesce(other_exits, 0) AS BIGINT) AS other_exits, CAST(coalesce(transfers, 0) AS BIGINT) AS transfers,
       CAST(coalesce(visits, 0) AS BIGINT) AS visits, CAST(coalesce(visit_cost, 0) AS DECIMAL(20, 2)) AS visit_cost,
       CAST(coalesce(donations, 0) AS BIGINT) AS donations, CAST(coalesce(donors, 0) AS BIGINT) AS donors,
       CAST(coalesce(amount, 0) AS DECIMAL(20, 2)) AS amount
FROM months LEFT JOIN moves USING (month) LEFT JOIN vis USING (month) LEFT JOIN gifts USING (month)
