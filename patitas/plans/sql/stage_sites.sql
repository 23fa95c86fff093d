-- Typed site list: title-cased text, absolute capacity, phone without hyphens, active flag.
SELECT
    md5(coalesce(id_sede, '_dbt_utils_surrogate_key_null_')) AS sede_key,
    id_sede AS sede_id,
    array_to_string(list_transform(regexp_extract_all(lower(trim(nombre_sede)), '[^\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+|[\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]'), lambda t: upper(left(t, 1)) || substr(t, 2)), '') AS nombre_sede,
    coalesce(array_to_string(list_transform(regexp_extract_all(lower(trim(tipo_instalacion)), '[^\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+|[\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]'), lambda t: upper(left(t, 1)) || substr(t, 2)), ''), 'No Definido') AS tipo_instalacion,
    abs(CAST(trim(capacidad_maxima) AS BIGINT)) AS capacidad_maxima,
    array_to_string(list_transform(regexp_extract_all(lower(trim(direccion)), '[^\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+|[\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]'), lambda t: upper(left(t, 1)) || substr(t, 2)), '') AS direccion,
    array_to_string(list_transform(regexp_extract_all(lower(trim(ciudad)), '[^\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+|[\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]'), lambda t: upper(left(t, 1)) || substr(t, 2)), '') AS ciudad,
    codigo_postal,
    replace(telefono, '-', '') AS telefono,
    array_to_string(list_transform(regexp_extract_all(lower(trim(responsable_sede)), '[^\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+|[\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]'), lambda t: upper(left(t, 1)) || substr(t, 2)), '') AS responsable_sede,
    coalesce(lower(trim(es_activa)) IN ('true', 'sí', 'si', 't', '1'), false) AS is_active
FROM sedes
