-- Visits and spend per animal member; spend of unmatched ids goes to the unknown animal.
WITH v AS ({{stage_visits}}),
d AS ({{dim_animals}}),
per_id AS (SELECT animal_id, count(*) AS visits, sum(coste_visita) AS total_cost FROM v GROUP BY animal_id)
SELECT coalesce(d.dim_animal_key, '6bb61e3b7bce0931da574d19d1d82c88') AS dim_animal_key,
       CAST(sum(p.visits) AS BIGINT) AS visits, CAST(sum(p.total_cost) AS DECIMAL(20, 2)) AS total_cost
FROM per_id p LEFT JOIN d ON p.animal_id = d.natural_animal_id
GROUP BY 1
