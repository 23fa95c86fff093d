-- Animals present per site at the end of each day from 2024-01-01 to 2026-06-30.
WITH cm AS ({{current_movements}}),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
last_of_day AS (
    SELECT * FROM (
        SELECT animal_id, sede_id, tipo_evento, CAST(fecha_evento AS DATE) AS day,
               row_number() OVER (PARTITION BY animal_id, CAST(fecha_evento AS DATE) ORDER BY animal_seq DESC) AS rn
        FROM cm)
    WHERE rn = 1
), spans AS (
    SELECT animal_id, sede_id, tipo_evento, day AS from_day,
           lead(day) OVER (PARTITION BY animal_id ORDER BY day) AS next_day
    FROM last_of_day
)
SELECT s.sede_id, d.day, CAST(count(*) AS BIGINT) AS animals_present
FROM spans s JOIN days d ON d.day >= s.from_day AND (s.next_day IS NULL OR d.day < s.next_day)
WHERE s.tipo_evento IS DISTINCT FROM 'SALIDA'
GROUP BY 1, 2
