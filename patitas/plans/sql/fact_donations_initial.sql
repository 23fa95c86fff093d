-- Donations fact, first full build: donor key (or -1), hashed campaign key, date key.
WITH staged AS ({{stage_donations}}),
users AS ({{dim_users}})
SELECT s.donation_key, s.transaction_id, coalesce(u.dim_usuario_key, '-1') AS usuario_key,
       md5(coalesce(s.campaign_id, '_dbt_utils_surrogate_key_null_')) AS campana_key,
       s.donation_date AS fecha_key, s.donation_amount AS importe, s.payment_method AS metodo_pago
FROM staged s LEFT JOIN users u ON s.user_id = u.natural_user_id
