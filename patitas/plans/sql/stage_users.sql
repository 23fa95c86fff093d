-- Cleansed current people: open versions of the contact/membership history, test records dropped.
WITH keyed AS (
    SELECT md5(concat_ws('-', coalesce(id_usuario, '_dbt_utils_surrogate_key_null_'),
                              coalesce(nombre_completo, '_dbt_utils_surrogate_key_null_'),
                              coalesce(coalesce(fecha_nacimiento, '1900-01-01'), '_dbt_utils_surrogate_key_null_'))) AS user_key, *
    FROM adopters
), picked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_key, _loaded_at
            ORDER BY id_usuario NULLS FIRST, nombre_completo NULLS FIRST, genero NULLS FIRST, fecha_nacimiento NULLS FIRST,
                     email NULLS FIRST, telefono NULLS FIRST, codigo_postal NULLS FIRST, profesion NULLS FIRST,
                     tipo_usuario NULLS FIRST, canal_captacion NULLS FIRST, es_socio NULLS FIRST, fecha_alta NULLS FIRST) AS rn
        FROM keyed)
    WHERE rn = 1
), lagged AS (
    SELECT *, row_number() OVER w AS pos, lag(email) OVER w AS l_email, lag(telefono) OVER w AS l_tel,
           lag(tipo_usuario) OVER w AS l_tipo, lag(es_socio) OVER w AS l_socio
    FROM picked WINDOW w AS (PARTITION BY user_key ORDER BY _loaded_at)
), opened AS (
    SELECT * FROM lagged
    WHERE pos = 1 OR email IS DISTINCT FROM l_email OR telefono IS DISTINCT FROM l_tel
       OR tipo_usuario IS DISTINCT FROM l_tipo OR es_socio IS DISTINCT FROM l_socio
), current_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY _loaded_at DESC) AS r2 FROM opened) WHERE r2 = 1
), dated AS (
    SELECT *,
        coalesce(try_strptime(regexp_extract(trim(fecha_nacimiento), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d')::DATE,
                 try_strptime(trim(fecha_nacimiento), '%m/%d/%Y')::DATE, try_strptime(trim(fecha_nacimiento), '%d-%b-%Y')::DATE) AS birth,
        coalesce(try_strptime(regexp_extract(trim(fecha_alta), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d')::DATE,
                 try_strptime(trim(fecha_alta), '%m/%d/%Y')::DATE, try_strptime(trim(fecha_alta), '%d-%b-%Y')::DATE) AS signup,
        regexp_replace(regexp_replace(trim(telefono), '[^0-9]', '', 'g'), '^34', '') AS phone_digits,
        regexp_replace(trim(codigo_postal), '[^0-9]', '', 'g') AS postal_digits
    FROM current_rows
), staged AS (
    SELECT
        user_key,
        id_usuario AS user_id,
        CASE WHEN nombre_completo IS NULL OR trim(nombre_completo) = '' OR lower(nombre_completo) LIKE '%null%'
                  OR lower(nombre_completo) LIKE '%error%' THEN 'Anónimo'
             ELSE array_to_string(list_transform(regexp_extract_all(lower(trim(regexp_replace(nombre_completo, '[0-9]', '', 'g'))), '[^\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+|[\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]'), lambda t: upper(left(t, 1)) || substr(t, 2)), '')
        END AS nombre_completo,
        CASE WHEN upper(trim(genero)) IN ('FEMENINO', 'F', 'MUJER') THEN 'FEMENINO'
             WHEN upper(trim(genero)) IN ('MASCULINO', 'M', 'HOMBRE') THEN 'MASCULINO' ELSE 'DESCONOCIDO' END AS genero_usuario,
        CASE WHEN birth <= DATE '2026-07-01' AND 2026 - year(birth) <= 100 THEN birth END AS fecha_nacimiento,
        CASE WHEN lower(trim(email)) <> 'null' AND email LIKE '%@%.%' THEN lower(trim(email)) END AS email,
        CASE WHEN length(phone_digits) = 9 THEN phone_digits END AS telefono,
        CASE WHEN length(postal_digits) = 5 THEN postal_digits END AS codigo_postal,
        CASE WHEN lower(trim(profesion)) = 'null' THEN NULL
             ELSE array_to_string(list_transform(regexp_extract_all(lower(trim(profesion)), '[^\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+|[\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]'), lambda t: upper(left(t, 1)) || substr(t, 2)), '')
        END AS profesion,
        upper(trim(tipo_usuario)) AS tipo_usuario,
        upper(trim(canal_captacion)) AS canal_captacion,
        CASE WHEN upper(trim(es_socio)) IN ('SI', 'YES', '1', 'TRUE', 'T', 'Y') THEN true
             WHEN upper(trim(es_socio)) IN ('NO', '0', 'FALSE', 'F', 'N') THEN false END AS es_socio,
        signup AS fecha_alta_at,
        _loaded_at AS ingested_at
    FROM dated
)
SELECT * FROM staged
WHERE NOT (lower(nombre_completo) IN ('maria final', 'test', 'usuario prueba') OR nombre_completo LIKE '%Prueba%')
