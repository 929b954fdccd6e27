-- All columns but the surrogate keys, whose numbering is free.
SELECT carte_id, coalesce(strftime(date_id, '%Y%m%d')::INT, -1) AS temps_key,
    capitaine_id, patron_pecheur_id, navire_id, nullif(trim(capitaine_commune, ' '), '') AS commune,
    carte_benefice, carte_depense, carte_recette, carte_rendement, carte_carburant_qte,
    if(carte_maree < 0, NULL, carte_maree) AS carte_maree, carte_tonnage_epe
FROM cards
LEFT JOIN vessels ON navire_id = carte_autorisation_navire_id
LEFT JOIN calendar ON date_id = carte_date_delivrance
