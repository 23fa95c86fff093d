-- Full contact/membership history of people: one row per version with valid_from and valid_to.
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
)
SELECT user_key, id_usuario, nombre_completo, genero, fecha_nacimiento, email, telefono, codigo_postal, profesion,
       tipo_usuario, canal_captacion, es_socio, fecha_alta, _loaded_at, _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY user_key ORDER BY _loaded_at) AS valid_to
FROM opened
