-- Sites with more animals than their largest stated capacity on any day.
WITH days AS ({{site_daily_occupancy}}),
sites AS ({{dim_sites}}),
capacity AS (SELECT natural_sede_id, max(capacidad_maxima) AS capacity FROM sites GROUP BY 1),
joined AS (
    SELECT c.natural_sede_id, c.capacity, d.day, d.animals_present, max(d.animals_present) OVER (PARTITION BY d.sede_id) AS peak
    FROM days d JOIN capacity c ON c.natural_sede_id = d.sede_id
)
SELECT natural_sede_id, CAST(capacity AS BIGINT) AS capacidad_maxima,
       CAST(count(*) FILTER (WHERE animals_present > capacity) AS BIGINT) AS days_over,
       min(day) FILTER (WHERE animals_present > capacity) AS first_day_over,
       max(day) FILTER (WHERE animals_present > capacity) AS last_day_over,
       max(peak) AS peak_animals,
       min(day) FILTER (WHERE animals_present = peak) AS peak_day
FROM joined GROUP BY 1, 2 HAVING count(*) FILTER (WHERE animals_present > capacity) > 0
