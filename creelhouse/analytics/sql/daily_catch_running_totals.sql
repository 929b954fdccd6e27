SELECT *,
    sum(weight) OVER (ORDER BY date_id RANGE INTERVAL 29 DAYS PRECEDING) AS weight_30_days,
    sum(weight) OVER (PARTITION BY year(date_id) ORDER BY date_id) AS weight_year_to_date
FROM (
    SELECT date_id, count(capture_id) AS captures, coalesce(sum(kilos), 0) AS weight
    FROM calendar LEFT JOIN captures ON started = date_id
    GROUP BY ALL
)
