SELECT campagne_id, capitaine_id, started AS date_debut, ended AS date_fin, duree_jours,
    campagne_jours_mer AS jours_mer, campagne_jours_peche AS jours_peche
FROM campaigns
WHERE DATE '2026-06-30' BETWEEN started AND ended
