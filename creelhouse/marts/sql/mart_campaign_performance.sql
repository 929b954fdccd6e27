SELECT campagne_id, carte_id, annee, month(started)::INT AS mois,
    quarter(started)::INT AS trimestre, started AS date_debut, ended AS date_fin, capitaine_id,
    coalesce(commune, 'Non renseignée') AS capitaine_commune,
    if(sexe <> 'Inconnu', sexe, 'Non renseigné') AS capitaine_sexe,
    duree_jours, campagne_jours_mer AS jours_mer, campagne_jours_peche AS jours_peche,
    campagne_nbre_equipage AS nbre_equipage, campagne_nbr_femme_abord AS nbr_femme_abord,
    coalesce(lines, 0) AS nombre_captures, pieces AS quantite_capturee_total,
    kilos AS poids_capture_total, francs AS valeur_captures_total,
    campagne_benefice, campagne_depense, campagne_recette, campagne_rendement,
    campagne_carburant_qte, campagne_salaire_matelots, campagne_salaire_patron,
    campagne_charges_sociales
FROM campaigns
LEFT JOIN persons ON personne_id = capitaine_id
LEFT JOIN (
    SELECT capture_campagne_id, count(*), sum(capture_nombre), sum(kilos), sum(capture_valeurxpf)
    FROM captures
    GROUP BY ALL
) AS caught(campagne_id, lines, pieces, kilos, francs) USING (campagne_id)
