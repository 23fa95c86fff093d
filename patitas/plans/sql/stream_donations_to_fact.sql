-- Donations fact after the whole stream: the current version of each donation.
WITH c AS ({{current_donations}})
SELECT donation_key, transaction_id, usuario_key, campana_key, donation_date AS fecha_key, donation_amount AS importe,
       payment_method AS metodo_pago
FROM c
