-- Animals present per current site after the whole stream.
WITH st AS ({{animal_current_status}})
SELECT current_sede_id AS sede_id, CAST(count(*) AS BIGINT) AS animals_present FROM st WHERE status = 'in_shelter' GROUP BY 1
