-- Type-2 history of animals over all loads, versioned on weight, microchip and intake condition.
WITH keyed AS (
    SELECT md5(concat_ws('-', coalesce(id_animal, '_dbt_utils_surrogate_key_null_'),
                              coalesce(nombre, '_dbt_utils_surrogate_key_null_'),
                              coalesce(fecha_nacimiento_estimada, '_dbt_utils_surrogate_key_null_'))) AS animal_key, *
    FROM animales
), picked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY animal_key, _loaded_at
            ORDER BY id_animal NULLS FIRST, nombre NULLS FIRST, especie NULLS FIRST, raza NULLS FIRST, color NULLS FIRST,
                     genero NULLS FIRST, fecha_nacimiento_estimada NULLS FIRST, peso_kg NULLS FIRST, tiene_microchip NULLS FIRST,
                     condicion_ingreso NULLS FIRST, fecha_actualizacion NULLS FIRST) AS rn
        FROM keyed)
    WHERE rn = 1
), lagged AS (
    SELECT *, row_number() OVER w AS pos, lag(peso_kg) OVER w AS l_peso, lag(tiene_microchip) OVER w AS l_chip,
           lag(condicion_ingreso) OVER w AS l_cond
    FROM picked WINDOW w AS (PARTITION BY animal_key ORDER BY _loaded_at)
), opened AS (
    SELECT * FROM lagged
    WHERE pos = 1 OR peso_kg IS DISTINCT FROM l_peso OR tiene_microchip IS DISTINCT FROM l_chip OR condicion_ingreso IS DISTINCT FROM l_cond
)
SELECT animal_key, id_animal, nombre, especie, raza, color, genero, fecha_nacimiento_estimada, peso_kg, tiene_microchip,
       condicion_ingreso, fecha_actualizacion, _loaded_at, _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY animal_key ORDER BY _loaded_at) AS valid_to
FROM opened
