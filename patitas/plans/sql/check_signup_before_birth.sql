-- People whose sign-up date precedes their birth date.
WITH d AS ({{dim_users}})
SELECT dim_usuario_key, natural_user_id, fecha_nacimiento, fecha_alta_at FROM d
WHERE fecha_alta_at IS NOT NULL AND fecha_nacimiento IS NOT NULL AND fecha_alta_at < fecha_nacimiento
