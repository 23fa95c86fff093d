-- Current version of each donation with donor and campaign keys.
WITH parsed AS (
    SELECT transaction_id, event_timestamp, _loaded_at,
           CASE WHEN trim(payload_donacion) <> '' THEN payload_donacion END AS p
    FROM donations
), staged AS (
    SELECT
        md5(coalesce(transaction_id, '_dbt_utils_surrogate_key_null_')) AS donation_key,
        transaction_id,
        json_extract_string(p, '$.user_id') AS user_id,
        CAST(trim(event_timestamp) AS TIMESTAMP) AS donation_at,
        CAST(CAST(trim(event_timestamp) AS TIMESTAMP) AS DATE) AS donation_date,
        CASE WHEN regexp_full_match(trim(replace(replace(json_extract_string(p, '$.importe'), '€', ''), ',', '.')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(trim(replace(replace(json_extract_string(p, '$.importe'), '€', ''), ',', '.')) AS DECIMAL(10, 2)) END AS donation_amount,
        upper(trim(json_extract_string(p, '$.metodo_pago'))) AS payment_method,
        json_extract_string(p, '$.campaign.campaign_id') AS campaign_id,
        json_extract_string(p, '$.campaign.campaign_name') AS campaign_name,
        CAST(json_extract_string(p, '$.campaign.budget') AS DECIMAL(10, 2)) AS campaign_budget,
        _loaded_at AS loaded_at
    FROM parsed
), newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY donation_key
            ORDER BY loaded_at DESC, donation_at DESC NULLS LAST, transaction_id NULLS FIRST, user_id NULLS FIRST,
                     donation_date NULLS FIRST, donation_amount NULLS FIRST, payment_method NULLS FIRST,
                     campaign_id NULLS FIRST, campaign_name NULLS FIRST, campaign_budget NULLS FIRST) AS rn
        FROM staged)
    WHERE rn = 1
), user_keys AS (
    SELECT DISTINCT natural_user_id, dim_usuario_key FROM ({{dim_users}})
)
SELECT n.donation_key, n.transaction_id, n.user_id, coalesce(u.dim_usuario_key, '-1') AS usuario_key, n.campaign_id,
       md5(coalesce(n.campaign_id, '_dbt_utils_surrogate_key_null_')) AS campana_key,
       n.donation_at, n.donation_date, n.donation_amount, n.payment_method, n.loaded_at
FROM newest n LEFT JOIN user_keys u ON n.user_id = u.natural_user_id
