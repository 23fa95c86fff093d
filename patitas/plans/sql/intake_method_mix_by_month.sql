-- Intakes per month and method with the method's share of the month.
WITH cm AS ({{current_movements}}),
per AS (
    SELECT date_trunc('month', fecha_evento)::DATE AS month, metodo_evento, count(*) AS intakes
    FROM cm WHERE tipo_evento = 'ENTRADA' GROUP BY 1, 2
)
SELECT month, metodo_evento, CAST(intakes AS BIGINT) AS intakes,
       intakes / sum(intakes) OVER (PARTITION BY month) AS share
FROM per
