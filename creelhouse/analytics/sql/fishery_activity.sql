SELECT code, annee, count(DISTINCT carte_id) AS cards, count(*) AS campaigns,
    sum(campagne_recette) AS recette,
    sum((SELECT sum(kilos) FROM captures WHERE capture_campagne_id = campagne_id)) AS weight
FROM campaigns JOIN card_fisheries USING (carte_id)
WHERE annee IS NOT NULL
GROUP BY code, annee
