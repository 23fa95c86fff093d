-- Rows and distinct ids per raw source and load stamp.
SELECT 'adopters' AS source, _loaded_at AS loaded_at, count(*) AS rows, count(DISTINCT id_usuario) AS distinct_ids FROM adopters GROUP BY 2
UNION ALL SELECT 'animales', _loaded_at, count(*), count(DISTINCT id_animal) FROM animales GROUP BY 2
UNION ALL SELECT 'movimientos', _loaded_at, count(*), count(DISTINCT id_movimiento) FROM movimientos GROUP BY 2
UNION ALL SELECT 'visitas_medicas', _loaded_at, count(*), count(DISTINCT id_visita) FROM visitas_medicas GROUP BY 2
UNION ALL SELECT 'donations', _loaded_at, count(*), count(DISTINCT transaction_id) FROM donations GROUP BY 2
UNION ALL SELECT 'sedes', _loaded_at, count(*), count(DISTINCT id_sede) FROM sedes GROUP BY 2
UNION ALL SELECT 'zip_codes', _loaded_at, count(*), count(DISTINCT codigo_postal) FROM zip_codes GROUP BY 2
