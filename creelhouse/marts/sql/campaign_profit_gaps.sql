SELECT campagne_id, campagne_recette, campagne_depense, campagne_benefice,
    campagne_benefice - (campagne_recette - campagne_depense) AS gap
FROM campaigns
WHERE abs(gap) > 1
