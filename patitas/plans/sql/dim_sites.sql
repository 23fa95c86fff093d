-- Sites dimension: the cleansed sites with renamed keys, repeated ids kept.
WITH s AS ({{stage_sites}})
SELECT sede_key AS dim_sede_key, sede_id AS natural_sede_id, nombre_sede, tipo_instalacion, capacidad_maxima, direccion,
       ciudad, codigo_postal, telefono, responsable_sede, is_active
FROM s
