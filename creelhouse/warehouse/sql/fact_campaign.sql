-- All columns but the surrogate keys, whose numbering is free.
SELECT campagne_id, carte_id, navire_id,
    coalesce(strftime(started, '%Y%m%d')::INT, -1) AS temps_debut_key,
    coalesce(strftime(ended, '%Y%m%d')::INT, -1) AS temps_fin_key,
    duree_jours, campagne_benefice, campagne_depense, campagne_recette, campagne_rendement,
    campagne_carburant_qte, campagne_charges_sociales, campagne_jours_mer, campagne_jours_peche,
    campagne_nbre_equipage, campagne_nbr_femme_abord, campagne_salaire_matelots,
    campagne_salaire_patron, campagne_tonnage_epe
FROM campaigns
