-- Adoptions and adopters per adopter province and month.
WITH cm AS ({{current_movements}}),
prov AS (SELECT natural_user_id, min(provincia) AS provincia FROM ({{dim_users}}) GROUP BY 1)
SELECT coalesce(p.provincia, 'Desconocido') AS provincia, date_trunc('month', cm.fecha_evento)::DATE AS month,
       CAST(count(*) AS BIGINT) AS adoptions, CAST(count(DISTINCT cm.user_id) AS BIGINT) AS adopters
FROM cm LEFT JOIN prov p ON cm.user_id = p.natural_user_id
WHERE cm.is_adoption
GROUP BY 1, 2
