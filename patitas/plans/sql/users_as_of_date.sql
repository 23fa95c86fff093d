-- People's tracked state at 2025-06-30 23:59:59 (half-open versions).
WITH h AS ({{users_history}})
SELECT user_key, id_usuario, email, telefono, tipo_usuario, es_socio, valid_from FROM h
WHERE valid_from <= TIMESTAMP '2025-06-30 23:59:59' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-06-30 23:59:59')
