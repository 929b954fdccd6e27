WITH RECURSIVE links(one, other) AS (
    SELECT capitaine_id, patron_pecheur_id FROM cards WHERE capitaine_id <> patron_pecheur_id
    UNION
    SELECT patron_pecheur_id, capitaine_id FROM cards WHERE capitaine_id <> patron_pecheur_id
),
reached(origin, personne_id) AS (
    SELECT personne_id, personne_id FROM persons
    UNION
    SELECT origin, other FROM reached JOIN links ON one = personne_id WHERE origin < other
)
SELECT personne_id, group_id, count(*) OVER (PARTITION BY group_id) AS persons,
    count(*) FILTER (est_capitaine) OVER (PARTITION BY group_id) AS captains
FROM (SELECT personne_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN persons USING (personne_id)
