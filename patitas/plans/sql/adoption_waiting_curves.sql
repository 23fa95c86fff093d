-- Kaplan-Meier estimate of the wait for adoption, by species, breed and sex.
WITH stays AS ({{animal_stay_episodes}}), a AS ({{dim_animals}}),
waits AS (
    SELECT a.especie_animal, a.raza_animal, a.sexo_animal, s.adopted,
           coalesce(s.stay_days, date_diff('day', CAST(s.intake_at AS DATE), DATE '2026-07-01')) AS days
    FROM stays s JOIN a ON s.animal_id = a.natural_animal_id
), steps AS (
    SELECT e.especie_animal, e.raza_animal, e.sexo_animal, e.days, e.adoptions,
           (SELECT count(*) FROM waits w
            WHERE w.especie_animal IS NOT DISTINCT FROM e.especie_animal AND w.raza_animal IS NOT DISTINCT FROM e.raza_animal
              AND w.sexo_animal IS NOT DISTINCT FROM e.sexo_animal AND w.days >= e.days) AS at_risk
    FROM (SELECT especie_animal, raza_animal, sexo_animal, days, count(*) AS adoptions
          FROM waits WHERE adopted AND days IS NOT NULL GROUP BY ALL) e
)
SELECT especie_animal, raza_animal, sexo_animal, CAST(days AS INTEGER) AS days, at_risk, adoptions,
       product(1 - adoptions / at_risk) OVER (
           PARTITION BY especie_animal, raza_animal, sexo_animal ORDER BY days) AS still_waiting
FROM steps
