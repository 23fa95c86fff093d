-- Movements dated before the moved animal's known birth date.
WITH f AS ({{fact_movements_initial}}),
a AS ({{dim_animals}})
SELECT f.movimiento_key, f.natural_movimiento_id, f.fecha_evento, a.natural_animal_id, a.fecha_nacimiento
FROM f JOIN a ON f.dim_animal_key = a.dim_animal_key
WHERE a.fecha_nacimiento IS NOT NULL AND a.fecha_nacimiento > CAST(f.fecha_evento AS DATE)
