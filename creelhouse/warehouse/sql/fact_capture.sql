-- All columns but the surrogate keys, whose numbering is free.
SELECT capture_id, capture_campagne_id AS campagne_id,
    coalesce(strftime(started, '%Y%m%d')::INT, -1) AS temps_key, carte_id, navire_id,
    capture_categorie_code AS categorie_code,
    if(capture_categorie_code IS NULL, NULL, left(capture_produit, 400)) AS produit,
    left(capture_technique, 200) AS technique, left(capture_transformation, 200) AS transformation,
    capture_nombre, capture_poids_entier_total, capture_poids_transf_total, capture_valeurxpf
FROM captures
