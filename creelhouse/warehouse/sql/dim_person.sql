-- All columns but the surrogate keys, whose numbering is free.
SELECT personne_id, commune, date_naissance,
    if(year(date_naissance) BETWEEN 1900 AND 2030, year(date_naissance), NULL)::INT
        AS annee_naissance,
    sexe, est_capitaine, est_patron
FROM persons
UNION ALL SELECT NULL, 'Non renseignée', NULL, NULL, 'Inconnu', false, false
