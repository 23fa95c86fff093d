-- Transfers between sites: previous row's site to the transfer's own site.
WITH cm AS ({{current_movements}}),
flows AS (
    SELECT animal_id, tipo_evento, animal_seq, sede_id AS destination_sede_id,
           lag(sede_id) OVER (PARTITION BY animal_id ORDER BY animal_seq) AS origin_sede_id
    FROM cm
)
SELECT origin_sede_id, destination_sede_id, CAST(count(*) AS BIGINT) AS transfers,
       CAST(count(DISTINCT animal_id) AS BIGINT) AS animals
FROM flows WHERE tipo_evento = 'TRASLADO' AND animal_seq > 1
GROUP BY origin_sede_id, destination_sede_id
