-- All columns but the surrogate keys, whose numbering is free.
SELECT capture_campagne_id AS campagne_id, code AS categorie_code,
    if(code IS NULL, 'Inconnue', coalesce(max(species_name), 'Non renseigné')) AS categorie_nom,
    coalesce(sold_as, 'Non renseigné') AS produit, annee, month(started)::INT AS mois, capitaine_id,
    count(*) AS nombre_captures, sum(capture_nombre) AS quantite_capturee,
    sum(kilos) AS poids_capture, sum(capture_valeurxpf) AS valeur_captures
FROM (
    SELECT *, capture_categorie_code AS code,
        if(code IS NULL, 'Inconnu', left(capture_produit, 400)) AS sold_as
    FROM captures
)
WHERE capture_campagne_id IS NOT NULL
GROUP BY capture_campagne_id, code, sold_as, annee, started, capitaine_id
