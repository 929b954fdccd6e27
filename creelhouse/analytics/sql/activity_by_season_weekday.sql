SELECT CASE WHEN month(started) IN (12, 1, 2) THEN 'Été' WHEN month(started) <= 5 THEN 'Automne'
            WHEN month(started) <= 8 THEN 'Hiver' WHEN month(started) <= 11 THEN 'Printemps'
            ELSE 'Inconnu' END AS saison,
    coalesce(['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche']
             [isodow(started)], 'Inconnu') AS jour_semaine,
    count(campagne_id) AS campaigns, count(capture_id) AS captures,
    coalesce(sum(kilos), 0) AS weight
FROM (
    SELECT started, campagne_id FROM campaigns
    UNION ALL BY NAME
    SELECT started, capture_id, kilos FROM captures
)
GROUP BY ALL
