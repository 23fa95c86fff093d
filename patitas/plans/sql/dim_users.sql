-- Golden record per person id with city and province, plus the unknown member.
WITH users AS ({{stage_users}}),
codes AS ({{stage_postal_codes}}),
golden AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ingested_at DESC, user_key) AS rn FROM users)
    WHERE rn = 1
)
SELECT md5(coalesce(g.user_id, '_dbt_utils_surrogate_key_null_')) AS dim_usuario_key,
       g.user_id AS natural_user_id, g.genero_usuario, g.fecha_nacimiento, g.profesion, g.tipo_usuario,
       g.canal_captacion, g.es_socio, g.fecha_alta_at,
       coalesce(c.zip_code, 'Inválido') AS codigo_postal,
       coalesce(c.city_name, 'Desconocido') AS ciudad,
       coalesce(c.province_name, 'Desconocido') AS provincia
FROM golden g LEFT JOIN codes c ON g.codigo_postal = c.zip_code
UNION ALL
SELECT '-1', 'Desconocido', 'N/A', NULL, 'N/A', 'N/A', 'N/A', false, NULL, 'N/A', 'Desconocido', 'Desconocido'
