-- Campaign days raising more than mean + 3 std of the previous 28 days (days without gifts count as 0).
WITH c AS ({{current_donations}}),
daily AS (
    SELECT campaign_id, donation_date AS day, CAST(coalesce(sum(donation_amount), 0) AS DECIMAL(20, 2)) AS amount
    FROM c WHERE campaign_id IS NOT NULL AND donation_date IS NOT NULL GROUP BY 1, 2
), spans AS (SELECT campaign_id, min(day) AS a, max(day) AS b FROM daily GROUP BY 1),
cal AS (SELECT s.campaign_id, CAST(d AS DATE) AS day FROM spans s, range(s.a, s.b + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
series AS (
    SELECT cal.campaign_id, cal.day, coalesce(daily.amount, CAST(0 AS DECIMAL(20, 2))) AS amount
    FROM cal LEFT JOIN daily USING (campaign_id, day)
), scored AS (
    SELECT *, count(*) OVER w AS n, avg(CAST(amount AS DOUBLE)) OVER w AS baseline_mean,
           stddev_pop(CAST(amount AS DOUBLE)) OVER w AS baseline_std
    FROM series WINDOW w AS (PARTITION BY campaign_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT campaign_id, day, amount, baseline_mean, baseline_std FROM scored
WHERE n = 28 AND CAST(amount AS DOUBLE) > baseline_mean + 3 * baseline_std
