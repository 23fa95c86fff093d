-- Gifts, donors and money per donor province.
WITH c AS ({{current_donations}}),
prov AS (SELECT dim_usuario_key, min(provincia) AS provincia FROM ({{dim_users}}) GROUP BY 1)
SELECT CASE WHEN c.usuario_key = '-1' THEN 'Desconocido' ELSE coalesce(p.provincia, 'Desconocido') END AS provincia,
       CAST(count(*) AS BIGINT) AS donations,
       CAST(count(DISTINCT CASE WHEN c.usuario_key <> '-1' THEN c.usuario_key END) AS BIGINT) AS donors,
       CAST(coalesce(sum(c.donation_amount), 0) AS DECIMAL(20, 2)) AS amount
FROM c LEFT JOIN prov p ON c.usuario_key = p.dim_usuario_key
GROUP BY 1
