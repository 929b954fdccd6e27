SELECT campagne_id, frais_id, libelle AS nature_frais, montant, annee, month(started)::INT AS mois,
    capitaine_id, campagne_jours_mer AS jours_mer,
    coalesce(navire_origine, 'Non renseigné') AS navire_origine,
    coalesce(categorie_navigation, 'Non renseigné') AS navire_categorie_navigation,
    coalesce(length_band, 'Non renseigné') AS navire_tranche_longueur,
    coalesce(nb_moteurs, 0) AS navire_nb_moteurs,
    if(marque <> 'Inconnue', marque, 'Non renseigné') AS marque_moteur_principal,
    if(carburant <> 'Inconnu', carburant, 'Non renseigné') AS carburant_moteur_principal
FROM fee_lines LEFT JOIN fleet USING (navire_id) LEFT JOIN main_engines USING (navire_id)
