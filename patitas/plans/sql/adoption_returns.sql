-- Adoptions followed by the animal's next intake within 180 days.
WITH cm AS ({{current_movements}}),
nxt AS (
    SELECT a.movimiento_key AS adoption_key, a.animal_id, a.user_id, a.fecha_evento AS adoption_at,
           r.movimiento_key AS return_key, r.fecha_evento AS return_at,
           row_number() OVER (PARTITION BY a.movimiento_key ORDER BY r.animal_seq) AS rn
    FROM cm a JOIN cm r ON a.animal_id = r.animal_id AND r.animal_seq > a.animal_seq AND r.tipo_evento = 'ENTRADA'
    WHERE a.is_adoption
)
SELECT adoption_key, animal_id, user_id, adoption_at, return_key, return_at,
       CAST(date_diff('day', CAST(adoption_at AS DATE), CAST(return_at AS DATE)) AS INTEGER) AS days_to_return
FROM nxt WHERE rn = 1 AND date_diff('day', CAST(adoption_at AS DATE), CAST(return_at AS DATE)) <= 180
