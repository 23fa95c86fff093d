-- Animals waiting over 90 days since their latest intake (no later exit), by profile.
WITH cm AS ({{current_movements}}),
marked AS (
    SELECT *, max(CASE WHEN tipo_evento = 'SALIDA' THEN 1 END) OVER (
                  PARTITION BY animal_id ORDER BY animal_seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS exit_after,
              row_number() OVER (PARTITION BY animal_id, tipo_evento ORDER BY animal_seq DESC) AS rk
    FROM cm
), waiting AS (
    SELECT animal_id, date_diff('day', CAST(fecha_evento AS DATE), DATE '2026-07-01') AS days_waiting
    FROM marked WHERE tipo_evento = 'ENTRADA' AND rk = 1 AND exit_after IS NULL
), a AS ({{dim_animals}})
SELECT a.especie_animal, a.raza_animal, a.sexo_animal, CAST(count(*) AS BIGINT) AS stagnant_animals,
       avg(days_waiting) AS mean_days_waiting
FROM waiting w JOIN a ON w.animal_id = a.natural_animal_id
WHERE days_waiting > 90
GROUP BY 1, 2, 3
