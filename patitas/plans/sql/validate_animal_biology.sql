-- Repaired birth date and rule-validated birth date and weight per current animal row.
WITH b AS ({{animal_biology_base}})
SELECT animal_key, especie_animal, birth_candidate, fecha_nacimiento, weight_raw, checked_weight AS peso_kg FROM b
