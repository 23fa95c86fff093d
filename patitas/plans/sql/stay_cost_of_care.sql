-- Movement and veterinary cost of every stay; a visit counts for the animal's last stay begun by that day, unless it had ended.
WITH cm AS ({{current_movements}}),
stays AS ({{animal_stay_episodes}}),
visits AS (SELECT row_number() OVER () AS n, upper(replace(animal_id, ' ', '')) AS animal, CAST(fecha_visita AS DATE) AS day, coste_visita
           FROM ({{stage_visits}}) WHERE fecha_visita IS NOT NULL),
exits AS (SELECT animal_id, animal_seq FROM cm WHERE tipo_evento = 'SALIDA'),
bounds AS (
    SELECT s.intake_key, s.animal_id, i.animal_seq AS first_seq, min(e.animal_seq) AS last_seq
    FROM stays s JOIN cm i ON i.movimiento_key = s.intake_key
    LEFT JOIN exits e ON e.animal_id = s.animal_id AND e.animal_seq > i.animal_seq
    GROUP BY 1, 2, 3
), moved AS (
    SELECT b.intake_key, sum(cm.coste_operacion) AS cost
    FROM bounds b JOIN cm ON cm.animal_id = b.animal_id AND cm.animal_seq >= b.first_seq
                         AND (b.last_seq IS NULL OR cm.animal_seq <= b.last_seq)
    GROUP BY 1
), placed AS (
    SELECT v.n, v.day, v.coste_visita, s.intake_key, s.exit_at,
           row_number() OVER (PARTITION BY v.n ORDER BY s.intake_at DESC, s.intake_key DESC) AS rn
    FROM visits v JOIN stays s ON s.animal_id = v.animal AND CAST(s.intake_at AS DATE) <= v.day
), treated AS (
    SELECT intake_key, count(*) AS visits, sum(coste_visita) AS cost
    FROM placed WHERE rn = 1 AND (exit_at IS NULL OR CAST(exit_at AS DATE) >= day) GROUP BY 1
)
SELECT s.intake_key, s.animal_id, s.adopted, s.stay_days,
       CAST(coalesce(m.cost, 0) AS DECIMAL(20, 2)) AS movement_cost,
       CAST(coalesce(t.visits, 0) AS BIGINT) AS visits,
       CAST(coalesce(t.cost, 0) AS DECIMAL(20, 2)) AS visit_cost,
       CAST(coalesce(m.cost, 0) + coalesce(t.cost, 0) AS DECIMAL(20, 2)) AS total_cost
FROM stays s LEFT JOIN moved m USING (intake_key) LEFT JOIN treated t USING (intake_key)
