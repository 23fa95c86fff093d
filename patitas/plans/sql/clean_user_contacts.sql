-- Standardised contact columns of every people row.
WITH t AS (
    SELECT id_usuario, _loaded_at, email, trim(email) AS te, trim(telefono) AS tt, trim(codigo_postal) AS tc,
           trim(fecha_nacimiento) AS tn, trim(fecha_alta) AS ta
    FROM adopters
), d AS (
    SELECT *,
        coalesce(try_strptime(regexp_extract(tn, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d')::DATE,
                 try_strptime(tn, '%m/%d/%Y')::DATE, try_strptime(tn, '%d-%b-%Y')::DATE) AS birth,
        coalesce(try_strptime(regexp_extract(ta, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d')::DATE,
                 try_strptime(ta, '%m/%d/%Y')::DATE, try_strptime(ta, '%d-%b-%Y')::DATE) AS signup,
        regexp_replace(regexp_replace(tt, '[^0-9]', '', 'g'), '^34', '') AS phone_digits,
        regexp_replace(tc, '[^0-9]', '', 'g') AS postal_digits
    FROM t
)
SELECT id_usuario, _loaded_at,
       CASE WHEN lower(te) <> 'null' AND email LIKE '%@%.%' THEN lower(te) END AS email,
       CASE WHEN length(phone_digits) = 9 THEN phone_digits END AS telefono,
       CASE WHEN length(postal_digits) = 5 THEN postal_digits END AS codigo_postal,
       CASE WHEN birth <= DATE '2026-07-01' AND 2026 - year(birth) <= 100 THEN birth END AS fecha_nacimiento,
       signup AS fecha_alta_at
FROM d
