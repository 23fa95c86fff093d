-- Newest load per raw source, its age at 2026-07-01 12:00:00 and a status.
WITH loads AS (
    SELECT 'adopters' AS source, max(_loaded_at) AS max_loaded_at FROM adopters
    UNION ALL SELECT 'animales', max(_loaded_at) FROM animales
    UNION ALL SELECT 'movimientos', max(_loaded_at) FROM movimientos
    UNION ALL SELECT 'visitas_medicas', max(_loaded_at) FROM visitas_medicas
    UNION ALL SELECT 'donations', max(_loaded_at) FROM donations
    UNION ALL SELECT 'sedes', max(_loaded_at) FROM sedes
    UNION ALL SELECT 'zip_codes', max(_loaded_at) FROM zip_codes
), aged AS (
    SELECT source, max_loaded_at,
           CAST(floor(epoch(TIMESTAMP '2026-07-01 12:00:00') - epoch(max_loaded_at)) AS BIGINT) AS age_seconds
    FROM loads
)
SELECT source, max_loaded_at, age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 172800 THEN 'error'
            WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END AS status
FROM aged
