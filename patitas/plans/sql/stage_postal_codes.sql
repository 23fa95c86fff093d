-- One row per raw postal code: padded code, title-cased city, province by prefix.
WITH first_row AS (
    SELECT codigo_postal, municipio_nombre FROM (
        SELECT *, row_number() OVER (PARTITION BY codigo_postal ORDER BY municipio_nombre NULLS LAST) AS rn FROM zip_codes)
    WHERE rn = 1
), padded AS (
    SELECT *, CASE WHEN length(codigo_postal) < 5 THEN lpad(codigo_postal, 5, '0') ELSE codigo_postal END AS zip_code
    FROM first_row
)
SELECT md5(coalesce(codigo_postal, '_dbt_utils_surrogate_key_null_')) AS zip_code_key,
       zip_code,
       array_to_string(list_transform(regexp_extract_all(lower(trim(municipio_nombre)), '[^\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+|[\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]'), lambda t: upper(left(t, 1)) || substr(t, 2)), '') AS city_name,
       coalesce(list_extract(['Álava', 'Albacete', 'Alicante', 'Almería', 'Ávila', 'Badajoz', 'Baleares', 'Barcelona', 'Burgos',
           'Cáceres', 'Cádiz', 'Castellón', 'Ciudad Real', 'Córdoba', 'A Coruña', 'Cuenca', 'Girona', 'Granada',
           'Guadalajara', 'Gipuzkoa', 'Huelva', 'Huesca', 'Jaén', 'León', 'Lleida', 'La Rioja', 'Lugo', 'Madrid',
           'Málaga', 'Murcia', 'Navarra', 'Ourense', 'Asturias', 'Palencia', 'Las Palmas', 'Pontevedra', 'Salamanca',
           'Santa Cruz de Tenerife', 'Cantabria', 'Segovia', 'Sevilla', 'Soria', 'Tarragona', 'Teruel', 'Toledo',
           'Valencia', 'Valladolid', 'Bizkaia', 'Zamora', 'Zaragoza', 'Ceuta', 'Melilla'],
           CASE WHEN regexp_full_match(substr(zip_code, 1, 2), '[0-9][0-9]') AND CAST(substr(zip_code, 1, 2) AS INTEGER) BETWEEN 1 AND 52
                THEN CAST(substr(zip_code, 1, 2) AS INTEGER) END), 'Desconocido') AS province_name
FROM padded
