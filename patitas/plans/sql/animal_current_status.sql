-- Where each animal is now and its lifetime movement counts.
WITH cm AS ({{current_movements}}),
last_row AS (
    SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY animal_seq DESC) AS rn FROM cm
), counts AS (
    SELECT animal_id,
           CAST(count(*) FILTER (WHERE tipo_evento = 'ENTRADA') AS BIGINT) AS intakes,
           CAST(count(*) FILTER (WHERE tipo_evento = 'TRASLADO') AS BIGINT) AS transfers,
           CAST(count(*) FILTER (WHERE tipo_evento = 'SALIDA') AS BIGINT) AS exits,
           CAST(count(*) FILTER (WHERE is_adoption) AS BIGINT) AS adoptions
    FROM cm GROUP BY animal_id
)
SELECT l.animal_id,
       CASE WHEN l.tipo_evento = 'SALIDA' THEN 'out' ELSE 'in_shelter' END AS status,
       CASE WHEN l.tipo_evento = 'SALIDA' THEN NULL ELSE l.sede_id END AS current_sede_id,
       l.fecha_evento AS last_event_at, l.tipo_evento AS last_event_type,
       c.intakes, c.transfers, c.exits, c.adoptions
FROM last_row l JOIN counts c USING (animal_id) WHERE l.rn = 1
