-- Movements, visits and donations whose ids match no dimension member.
WITH m AS ({{stage_movements}}),
v AS ({{stage_visits}}),
d AS ({{stage_donations}}),
animals AS (SELECT DISTINCT natural_animal_id AS id FROM ({{dim_animals}})),
users AS (SELECT DISTINCT natural_user_id AS id FROM ({{dim_users}})),
sites AS (SELECT DISTINCT sede_id AS id FROM ({{stage_sites}})),
refs AS (
    SELECT 'movements.animal' AS check_name, animal_id AS id, animal_id IN (SELECT id FROM animals) AS hit FROM m
    UNION ALL SELECT 'movements.user', user_id, user_id IN (SELECT id FROM users) FROM m
    UNION ALL SELECT 'movements.site', sede_id, sede_id IN (SELECT id FROM sites) FROM m
    UNION ALL SELECT 'visits.animal', animal_id, animal_id IN (SELECT id FROM animals) FROM v
    UNION ALL SELECT 'donations.user', user_id, user_id IN (SELECT id FROM users) FROM d
)
SELECT check_name,
       CAST(count(id) AS BIGINT) AS checked_rows,
       CAST(count(*) FILTER (WHERE id IS NOT NULL AND NOT hit) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT CASE WHEN id IS NOT NULL AND NOT hit THEN id END) AS BIGINT) AS distinct_orphans,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_rows
FROM refs GROUP BY 1
