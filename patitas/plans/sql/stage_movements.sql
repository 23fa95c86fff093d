-- Typed movements: one row per raw row, ids as given, method in title case.
SELECT
    md5(coalesce(id_movimiento, '_dbt_utils_surrogate_key_null_')) AS movimiento_key,
    id_movimiento AS movimiento_id,
    id_animal AS animal_id,
    id_usuario AS user_id,
    id_sede AS sede_id,
    upper(trim(tipo_evento)) AS tipo_evento,
    array_to_string(list_transform(
        regexp_extract_all(lower(trim(metodo_evento)), '[^\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+|[\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]'),
        lambda t: upper(left(t, 1)) || substr(t, 2)), '') AS metodo_evento,
    CAST(coste_operacion AS DECIMAL(10, 2)) AS coste_operacion,
    CAST(trim(fecha_evento) AS TIMESTAMP) AS fecha_evento
FROM movimientos
