-- Days from the latest earlier intake to each adoption, by species, breed and sex.
WITH cm AS ({{current_movements}}),
marked AS (
    SELECT *, last(CASE WHEN tipo_evento = 'ENTRADA' THEN fecha_evento END IGNORE NULLS) OVER (
                  PARTITION BY animal_id ORDER BY animal_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS intake_at
    FROM cm
), per AS (
    SELECT animal_id, date_diff('day', CAST(intake_at AS DATE), CAST(fecha_evento AS DATE)) AS days
    FROM marked WHERE is_adoption AND intake_at IS NOT NULL
), a AS ({{dim_animals}})
SELECT a.especie_animal, a.raza_animal, a.sexo_animal, CAST(count(*) AS BIGINT) AS adoptions,
       avg(days) AS mean_days, CAST(median(days) AS DOUBLE) AS median_days
FROM per JOIN a ON per.animal_id = a.natural_animal_id
GROUP BY 1, 2, 3
