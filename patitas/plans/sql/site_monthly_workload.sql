-- Movements and veterinary visits per site and month.
WITH cm AS ({{current_movements}}),
v AS ({{stage_visits}}),
moves AS (
    SELECT sede_id, date_trunc('month', fecha_evento)::DATE AS month,
           count(*) FILTER (WHERE tipo_evento = 'ENTRADA') AS intakes,
           count(*) FILTER (WHERE tipo_evento = 'TRASLADO') AS transfers,
           count(*) FILTER (WHERE tipo_evento = 'SALIDA') AS exits,
           sum(coste_operacion) AS movement_cost
    FROM cm GROUP BY 1, 2
), vis AS (
    SELECT sede_id, date_trunc('month', fecha_visita)::DATE AS month, count(*) AS visits, sum(coste_visita) AS visit_cost
    FROM v WHERE fecha_visita IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(m.sede_id, v.sede_id) AS sede_id, coalesce(m.month, v.month) AS month,
       CAST(coalesce(m.intakes, 0) AS BIGINT) AS intakes, CAST(coalesce(m.transfers, 0) AS BIGINT) AS transfers,
       CAST(coalesce(m.exits, 0) AS BIGINT) AS exits, CAST(coalesce(m.movement_cost, 0) AS DECIMAL(20, 2)) AS movement_cost,
       CAST(coalesce(v.visits, 0) AS BIGINT) AS visits, CAST(coalesce(v.visit_cost, 0) AS DECIMAL(20, 2)) AS visit_cost
FROM moves m FULL OUTER JOIN vis v ON m.sede_id IS NOT DISTINCT FROM v.sede_id AND m.month = v.month
