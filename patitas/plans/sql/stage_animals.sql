-- Cleansed current animals with corrected species and breed and validated biology.
WITH b AS ({{animal_biology_base}})
SELECT animal_key,
       upper(replace(id_animal, ' ', '')) AS animal_id,
       coalesce(upper(trim(nombre)), 'SIN NOMBRE') AS nombre_animal,
       especie_animal, raza_animal,
       coalesce(upper(trim(color)), 'DESCONOCIDO') AS color_animal,
       CASE WHEN upper(trim(genero)) IN ('H', 'HEMBRA', 'FEMENINO', 'F') THEN 'HEMBRA'
            WHEN upper(trim(genero)) IN ('M', 'MACHO', 'MASCULINO') THEN 'MACHO' ELSE 'DESCONOCIDO' END AS sexo_animal,
       fecha_nacimiento,
       checked_weight AS peso_kg,
       CASE WHEN upper(trim(tiene_microchip)) IN ('SI', 'YES', '1', 'TRUE', 'T', 'Y') THEN true
            WHEN upper(trim(tiene_microchip)) IN ('NO', '0', 'FALSE', 'F', 'N') THEN false END AS tiene_microchip,
       upper(trim(condicion_ingreso)) AS condicion_ingreso,
       CAST(trim(fecha_actualizacion) AS TIMESTAMP) AS actualizado_en_origen_at,
       _loaded_at AS ingested_at
FROM b
