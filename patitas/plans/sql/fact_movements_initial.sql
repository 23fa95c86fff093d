-- Movements fact, first full build: animal key (or the unknown animal), person and site keys, date key.
WITH m AS ({{stage_movements}}),
a AS ({{dim_animals}}),
u AS ({{dim_users}}),
s AS ({{stage_sites}})
SELECT m.movimiento_key,
       coalesce(a.dim_animal_key, '6bb61e3b7bce0931da574d19d1d82c88') AS dim_animal_key,
       u.dim_usuario_key, s.sede_key AS dim_sede_key,
       CAST(m.fecha_evento AS DATE) AS dim_fecha_key,
       m.movimiento_id AS natural_movimiento_id, m.tipo_evento, m.metodo_evento, m.coste_operacion, m.fecha_evento
FROM m
LEFT JOIN a ON m.animal_id = a.natural_animal_id
LEFT JOIN u ON m.user_id = u.natural_user_id
LEFT JOIN s ON m.sede_id = s.sede_id
