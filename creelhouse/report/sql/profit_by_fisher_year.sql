SELECT annee, capitaine_id, sum(campagne_recette) AS recette, sum(campagne_depense) AS depense,
    sum(campagne_benefice) AS benefice
FROM campaigns
WHERE annee IS NOT NULL
GROUP BY ALL
