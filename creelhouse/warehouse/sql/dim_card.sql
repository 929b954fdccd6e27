-- All columns but the surrogate keys, whose numbering is free.
SELECT carte_id,
    CASE WHEN regexp_full_match(cards.carte_type, '(?s)C.*ti.*re') THEN 'Côtière'
         WHEN regexp_full_match(cards.carte_type, '(?s)Ha.*ri.*re|Haut.*') THEN 'Hauturière'
         ELSE cards.carte_type END AS carte_type,
    cards.carte_type AS carte_type_source, carte_annee, carte_renouvellement,
    carte_autorisation_statut, carte_autorisation_annee, carte_autorisation_province,
    coalesce(nullif(trim(carte_autorisation_commune, ' '), ''), 'Non renseignée') AS commune
FROM cards
UNION ALL BY NAME SELECT 'Inconnu' AS carte_type, 'Non renseignée' AS commune
