-- Fact foreign keys with no dimension row.
WITH fm AS ({{fact_movements_initial}}),
fd AS ({{fact_donations_initial}}),
a AS ({{dim_animals}}),
u AS ({{dim_users}}),
s AS ({{stage_sites}}),
refs AS (
    SELECT 'fact_movements_initial.dim_animal_key' AS check_name, dim_animal_key AS v,
           dim_animal_key IN (SELECT dim_animal_key FROM a) AS hit FROM fm
    UNION ALL SELECT 'fact_movements_initial.dim_usuario_key', dim_usuario_key, dim_usuario_key IN (SELECT dim_usuario_key FROM u) FROM fm
    UNION ALL SELECT 'fact_movements_initial.dim_sede_key', dim_sede_key, dim_sede_key IN (SELECT sede_key FROM s) FROM fm
    UNION ALL SELECT 'fact_donations_initial.usuario_key', usuario_key, usuario_key IN (SELECT dim_usuario_key FROM u) FROM fd
)
SELECT check_name, v AS child_value, CAST(count(*) AS BIGINT) AS child_rows
FROM refs WHERE v IS NOT NULL AND NOT hit GROUP BY 1, 2
