SELECT depth::INT AS depth, if(depth >= 1, annee, NULL) AS annee,
    CASE WHEN depth < 2 THEN NULL WHEN started IS NULL THEN 'Inconnu'
         WHEN month(started) IN (12, 1, 2) THEN 'Été' WHEN month(started) <= 5 THEN 'Automne'
         WHEN month(started) <= 8 THEN 'Hiver' ELSE 'Printemps' END AS saison,
    if(depth >= 3, capture_categorie_code, NULL) AS categorie_code,
    if(depth = 4, left(capture_technique, 200), NULL) AS technique,
    count(*) AS captures, count(DISTINCT capture_campagne_id) AS campaigns,
    coalesce(sum(kilos), 0) AS weight, coalesce(sum(capture_valeurxpf), 0) AS value_xpf
FROM (SELECT *, unnest(range(5)) AS depth FROM captures)
GROUP BY 1, 2, 3, 4, 5
