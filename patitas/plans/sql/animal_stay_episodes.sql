-- Shelter stays from an intake (first row or after an exit) to the first later exit.
WITH cm AS ({{current_movements}}),
marked AS (
    SELECT *, tipo_evento = 'ENTRADA' AND (lag(tipo_evento) OVER w IS NULL AND row_number() OVER w = 1
                                           OR lag(tipo_evento) OVER w = 'SALIDA') AS is_start
    FROM cm WINDOW w AS (PARTITION BY animal_id ORDER BY animal_seq)
), grouped AS (
    SELECT *, max(CASE WHEN is_start THEN animal_seq END) OVER (PARTITION BY animal_id ORDER BY animal_seq
                                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay_seq,
              max(CASE WHEN tipo_evento = 'SALIDA' THEN animal_seq END) OVER (PARTITION BY animal_id ORDER BY animal_seq
                                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS exit_before
    FROM marked
), members AS (
    SELECT * FROM grouped WHERE stay_seq IS NOT NULL AND (exit_before IS NULL OR exit_before < stay_seq)
), stays AS (
    SELECT animal_id, stay_seq,
           max(CASE WHEN animal_seq = stay_seq THEN movimiento_key END) AS intake_key,
           max(CASE WHEN animal_seq = stay_seq THEN fecha_evento END) AS intake_at,
           max(CASE WHEN animal_seq = stay_seq THEN sede_id END) AS intake_sede_id,
           max(CASE WHEN tipo_evento = 'SALIDA' THEN fecha_evento END) AS exit_at,
           max(CASE WHEN tipo_evento = 'SALIDA' THEN sede_id END) AS exit_sede_id,
           max(CASE WHEN tipo_evento = 'SALIDA' THEN metodo_evento END) AS exit_method,
           coalesce(bool_or(CASE WHEN tipo_evento = 'SALIDA' THEN is_adoption END), false) AS adopted,
           count(*) FILTER (WHERE tipo_evento = 'TRASLADO') AS transfers
    FROM members GROUP BY 1, 2
)
SELECT intake_key, animal_id, intake_at, intake_sede_id, exit_at, exit_sede_id, exit_method, adopted,
       CAST(transfers AS BIGINT) AS transfers,
       CAST(date_diff('day', CAST(intake_at AS DATE), CAST(exit_at AS DATE)) AS INTEGER) AS stay_days
FROM stays
