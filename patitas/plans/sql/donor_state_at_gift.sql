-- Each donation with its donor's state at the time of the gift; the newest valid version counts.
WITH gifts AS ({{current_donations}}),
versions AS ({{users_history}}),
valid AS (
    SELECT g.donation_key, v.tipo_usuario, v.es_socio, v.valid_from,
           row_number() OVER (PARTITION BY g.donation_key ORDER BY v.valid_from DESC, v.user_key) AS rn
    FROM gifts g JOIN versions v
      ON v.id_usuario = g.user_id AND v.valid_from <= g.donation_at AND (v.valid_to IS NULL OR v.valid_to > g.donation_at)
)
SELECT g.donation_key, g.user_id, g.donation_at, g.donation_amount, upper(trim(v.tipo_usuario)) AS tipo_usuario,
       CASE WHEN upper(trim(v.es_socio)) IN ('SI', 'YES', '1', 'TRUE', 'T', 'Y') THEN true
            WHEN upper(trim(v.es_socio)) IN ('NO', '0', 'FALSE', 'F', 'N') THEN false END AS es_socio,
       v.valid_from AS state_since
FROM gifts g LEFT JOIN valid v ON v.donation_key = g.donation_key AND v.rn = 1
