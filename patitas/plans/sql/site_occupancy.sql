-- Animals present per site against the site's capacity.
WITH st AS ({{animal_current_status}}),
present AS (
    SELECT current_sede_id AS natural_sede_id, count(*) AS animals_present FROM st WHERE status = 'in_shelter' GROUP BY 1
), s AS ({{stage_sites}}),
best AS (
    SELECT * FROM (SELECT sede_id AS natural_sede_id, nombre_sede, capacidad_maxima,
                          row_number() OVER (PARTITION BY sede_id ORDER BY capacidad_maxima DESC NULLS LAST, nombre_sede NULLS LAST) AS rn
                   FROM s) WHERE rn = 1
)
SELECT b.natural_sede_id, b.nombre_sede, b.capacidad_maxima, CAST(coalesce(p.animals_present, 0) AS BIGINT) AS animals_present,
       CASE WHEN b.capacidad_maxima IS NOT NULL AND b.capacidad_maxima <> 0
            THEN CAST(coalesce(p.animals_present, 0) AS DOUBLE) / b.capacidad_maxima END AS occupancy_ratio
FROM best b LEFT JOIN present p ON b.natural_sede_id = p.natural_sede_id
