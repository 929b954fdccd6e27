-- All columns but the surrogate keys, whose numbering is free.
SELECT navire_id, built AS annee_construction,
    if(navire_longueur > 0, navire_longueur, NULL) AS longueur,
    coalesce(length_band, 'Inconnue') AS tranche_longueur,
    if(navire_jauge_brute > 0, navire_jauge_brute, NULL) AS jauge_brute,
    navire_origine AS origine, categorie_navigation, materiau, constructeur, nb_moteurs
FROM fleet
UNION ALL BY NAME SELECT 'Inconnue' AS tranche_longueur, 0 AS nb_moteurs
