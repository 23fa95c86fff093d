-- Golden record per normalised animal id plus the unknown animal.
WITH a AS ({{stage_animals}}),
golden AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY ingested_at DESC, animal_key) AS rn FROM a)
    WHERE rn = 1
)
SELECT animal_key AS dim_animal_key, animal_id AS natural_animal_id, nombre_animal, especie_animal, raza_animal,
       color_animal, sexo_animal, fecha_nacimiento, peso_kg, tiene_microchip, condicion_ingreso
FROM golden
UNION ALL
SELECT '6bb61e3b7bce0931da574d19d1d82c88', '-1', 'Animal No Registrado', 'Desconocido', 'Desconocido', 'Desconocido',
       'Desconocido', NULL, NULL, NULL, 'Error en Origen'
