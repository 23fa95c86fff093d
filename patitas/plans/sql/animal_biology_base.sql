-- Current animal versions with corrected species and breed and rule-validated biology (all working columns).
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
), current_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY animal_key ORDER BY _loaded_at DESC) AS r2 FROM opened) WHERE r2 = 1
), base AS (
    SELECT *,
        upper(trim(especie)) AS u_species,
        upper(trim(raza)) AS u_breed,
        coalesce(try_strptime(regexp_extract(trim(fecha_nacimiento_estimada), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d')::DATE,
                 try_strptime(trim(fecha_nacimiento_estimada), '%m/%d/%Y')::DATE, try_strptime(trim(fecha_nacimiento_estimada), '%d-%b-%Y')::DATE) AS parsed_birth,
        last_day(coalesce(
            try_strptime(regexp_extract(trim(substr(fecha_nacimiento_estimada, 1, 8) || '01'), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d')::DATE,
            try_strptime(trim(substr(fecha_nacimiento_estimada, 1, 8) || '01'), '%m/%d/%Y')::DATE,
            try_strptime(trim(substr(fecha_nacimiento_estimada, 1, 8) || '01'), '%d-%b-%Y')::DATE)) AS repaired_birth,
        trim(replace(peso_kg, ',', '.')) AS weight_text
    FROM current_rows
), classed AS (
    SELECT *,
        CASE WHEN u_species LIKE 'PERR%' THEN 'PERRO'
             WHEN u_species LIKE 'GAT%' THEN 'GATO'
             WHEN u_species LIKE 'PAJ%' OR u_species LIKE 'PÁJ%' THEN 'AVE'
             WHEN u_species LIKE 'CON%' THEN 'CONEJO'
             WHEN u_species LIKE 'HAMS%' THEN 'HAMSTER'
             WHEN u_species = 'PEZ' OR u_species LIKE 'TORT%' OR u_species LIKE 'DRAG%' THEN 'EXÓTICO'
             WHEN u_species IN ('T-REX', 'UNICORNIO') THEN 'DESCONOCIDO'
             ELSE coalesce(u_species, 'DESCONOCIDO') END AS species_class,
        CASE WHEN fecha_nacimiento_estimada IS NOT NULL AND parsed_birth IS NULL THEN repaired_birth
             WHEN parsed_birth > DATE '2026-07-01' THEN NULL ELSE parsed_birth END AS birth_candidate,
        CASE WHEN regexp_full_match(weight_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(weight_text AS DECIMAL(10, 2)) END AS weight_raw
    FROM base
), mapped AS (
    SELECT c.*, coalesce(m.especie_correcta, c.species_class) AS especie_animal,
           coalesce(m.raza_limpia, c.u_breed, 'DESCONOCIDO') AS raza_animal
    FROM classed c
    LEFT JOIN (SELECT DISTINCT especie_origen, raza_original, raza_limpia, especie_correcta FROM map_razas) m
      ON c.species_class = m.especie_origen AND c.u_breed = m.raza_original
)
SELECT m.*, r.especie AS rule_species,
       CASE WHEN 2026 - year(m.birth_candidate) > r.edad_maxima_biologica THEN NULL ELSE m.birth_candidate END AS fecha_nacimiento,
       CASE WHEN m.weight_raw BETWEEN r.peso_min_kg AND r.peso_max_kg THEN m.weight_raw END AS checked_weight
FROM mapped m LEFT JOIN map_especies_reglas r ON m.especie_animal = r.especie
