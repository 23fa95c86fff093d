-- Money raised per campaign (current donations) against the campaign's budget.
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
        CASE WHEN regexp_full_match(trim(replace(replace(json_extract_string(p, '$.importe'), '€', ''), ',', '.')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(trim(replace(replace(json_extract_string(p, '$.importe'), '€', ''), ',', '.')) AS DECIMAL(10, 2)) END AS donation_amount,
        upper(trim(json_extract_string(p, '$.metodo_pago'))) AS payment_method,
        json_extract_string(p, '$.campaign.campaign_id') AS campaign_id,
        json_extract_string(p, '$.campaign.campaign_name') AS campaign_name,
        CAST(json_extract_string(p, '$.campaign.budget') AS DECIMAL(10, 2)) AS campaign_budget,
        _loaded_at AS loaded_at
    FROM parsed
), current_rows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY donation_key
            ORDER BY loaded_at DESC, donation_at DESC NULLS LAST, transaction_id NULLS FIRST, user_id NULLS FIRST,
                     donation_amount NULLS FIRST, payment_method NULLS FIRST, campaign_id NULLS FIRST,
                     campaign_name NULLS FIRST, campaign_budget NULLS FIRST) AS rn
        FROM staged)
    WHERE rn = 1
), raised AS (
    SELECT md5(coalesce(campaign_id, '_dbt_utils_surrogate_key_null_')) AS campana_key,
           count(*) AS donations, coalesce(sum(donation_amount), 0) AS amount_raised
    FROM current_rows GROUP BY 1
), campaigns AS (
    SELECT md5(coalesce(campaign_id, '_dbt_utils_surrogate_key_null_')) AS dim_campana_key,
           campaign_id AS natural_campaign_id,
           array_to_string(list_transform(regexp_extract_all(lower(trim(campaign_name)), '[^\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+|[\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]'), lambda t: upper(left(t, 1)) || substr(t, 2)), '') AS campaign_name,
           CAST(campaign_budget AS DOUBLE) AS campaign_budget
    FROM (SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY donation_at DESC NULLS LAST, donation_key) AS rn FROM staged)
    WHERE rn = 1
)
SELECT r.campana_key, c.natural_campaign_id, c.campaign_name, c.campaign_budget,
       CAST(r.donations AS BIGINT) AS donations, CAST(r.amount_raised AS DECIMAL(20, 2)) AS amount_raised,
       CASE WHEN c.campaign_budget IS NOT NULL AND c.campaign_budget <> 0 THEN CAST(r.amount_raised AS DOUBLE) / c.campaign_budget END AS raised_over_budget,
       CASE WHEN c.campaign_budget IS NOT NULL AND c.campaign_budget <> 0 THEN (CAST(r.amount_raised AS DOUBLE) - c.campaign_budget) / c.campaign_budget END AS roi
FROM raised r LEFT JOIN campaigns c ON r.campana_key = c.dim_campana_key
