-- Weights and birth dates rejected by the species rules, per species.
WITH b AS ({{animal_biology_base}})
SELECT especie_animal, CAST(count(*) AS BIGINT) AS animals,
       CAST(count(*) FILTER (WHERE weight_raw IS NOT NULL AND checked_weight IS NULL) AS BIGINT) AS weight_rejected,
       CAST(count(*) FILTER (WHERE birth_candidate IS NOT NULL AND fecha_nacimiento IS NULL) AS BIGINT) AS birth_rejected,
       bool_or(rule_species IS NOT NULL) AS has_rule
FROM b GROUP BY 1
