-- Usable contact data per acquisition channel.
WITH u AS ({{stage_users}})
SELECT canal_captacion, CAST(count(*) AS BIGINT) AS users, CAST(count(email) AS BIGINT) AS with_email,
       CAST(count(telefono) AS BIGINT) AS with_phone, CAST(count(codigo_postal) AS BIGINT) AS with_postal_code,
       CAST(count(*) FILTER (WHERE nombre_completo = 'Anónimo') AS BIGINT) AS anonymous
FROM u GROUP BY 1
