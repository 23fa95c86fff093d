-- Share of present animals with a microchip, per current site.
WITH st AS ({{animal_current_status}}),
a AS ({{dim_animals}}),
j AS (
    SELECT st.current_sede_id AS sede_id, a.tiene_microchip
    FROM st LEFT JOIN a ON st.animal_id = a.natural_animal_id WHERE st.status = 'in_shelter'
)
SELECT sede_id, CAST(count(*) AS BIGINT) AS animals,
       CAST(count(*) FILTER (WHERE tiene_microchip) AS BIGINT) AS chipped,
       CAST(count(*) FILTER (WHERE NOT tiene_microchip) AS BIGINT) AS unchipped,
       CAST(count(*) FILTER (WHERE tiene_microchip IS NULL) AS BIGINT) AS unknown,
       CAST(count(*) FILTER (WHERE tiene_microchip) AS DOUBLE) / count(*) AS coverage
FROM j GROUP BY 1
