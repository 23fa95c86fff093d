-- Every tracked change of an animal record with old and new values.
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
), versions AS (
    SELECT * FROM lagged
    WHERE pos = 1 OR peso_kg IS DISTINCT FROM l_peso OR tiene_microchip IS DISTINCT FROM l_chip OR condicion_ingreso IS DISTINCT FROM l_cond
), paired AS (
    SELECT animal_key, id_animal, _loaded_at AS changed_at,
           lag(peso_kg) OVER v AS old_peso_kg, peso_kg AS new_peso_kg,
           lag(tiene_microchip) OVER v AS old_tiene_microchip, tiene_microchip AS new_tiene_microchip,
           lag(condicion_ingreso) OVER v AS old_condicion_ingreso, condicion_ingreso AS new_condicion_ingreso,
           row_number() OVER v AS n
    FROM versions WINDOW v AS (PARTITION BY animal_key ORDER BY _loaded_at)
)
SELECT animal_key, id_animal, changed_at, old_peso_kg, new_peso_kg, old_tiene_microchip, new_tiene_microchip,
       old_condicion_ingreso, new_condicion_ingreso
FROM paired WHERE n > 1
