-- Newest intake per animal and its number of intakes.
WITH cm AS ({{current_movements}}),
intakes AS (
    SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY animal_seq DESC) AS rn,
           count(*) OVER (PARTITION BY animal_id) AS intakes
    FROM cm WHERE tipo_evento = 'ENTRADA'
)
SELECT animal_id, movimiento_key, fecha_evento, sede_id, metodo_evento, CAST(intakes AS BIGINT) AS intakes
FROM intakes WHERE rn = 1
