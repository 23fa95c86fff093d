-- Repeated non-NULL values of every column declared unique.
WITH su AS ({{stage_users}}), sa AS ({{stage_animals}}), sv AS ({{stage_visits}}), sd AS ({{stage_donations}}),
ss AS ({{stage_sites}}), sp AS ({{stage_postal_codes}}), sm AS ({{stage_movements}}), du AS ({{dim_users}}),
da AS ({{dim_animals}}), fm AS ({{fact_movements_initial}}), fd AS ({{fact_donations_initial}}),
vals AS (
    SELECT 'stage_users' AS table_name, 'user_key' AS column_name, user_key AS value FROM su
    UNION ALL SELECT 'stage_animals', 'animal_key', animal_key FROM sa
    UNION ALL SELECT 'stage_visits', 'visita_medica_key', visita_medica_key FROM sv
    UNION ALL SELECT 'stage_donations', 'donation_key', donation_key FROM sd
    UNION ALL SELECT 'stage_donations', 'transaction_id', transaction_id FROM sd
    UNION ALL SELECT 'stage_sites', 'sede_key', sede_key FROM ss
    UNION ALL SELECT 'stage_sites', 'sede_id', sede_id FROM ss
    UNION ALL SELECT 'stage_postal_codes', 'zip_code_key', zip_code_key FROM sp
    UNION ALL SELECT 'stage_postal_codes', 'zip_code', zip_code FROM sp
    UNION ALL SELECT 'stage_movements', 'movimiento_key', movimiento_key FROM sm
    UNION ALL SELECT 'stage_movements', 'movimiento_id', movimiento_id FROM sm
    UNION ALL SELECT 'dim_users', 'dim_usuario_key', dim_usuario_key FROM du
    UNION ALL SELECT 'dim_animals', 'dim_animal_key', dim_animal_key FROM da
    UNION ALL SELECT 'dim_sites', 'dim_sede_key', sede_key FROM ss
    UNION ALL SELECT 'fact_movements_initial', 'movimiento_key', movimiento_key FROM fm
    UNION ALL SELECT 'fact_donations_initial', 'donation_key', donation_key FROM fd
)
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS occurrences
FROM vals WHERE value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
