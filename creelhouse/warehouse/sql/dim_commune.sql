-- All columns but the surrogate keys, whose numbering is free.
SELECT DISTINCT trim(town, ' ') AS commune, false AS is_unknown
FROM (
    SELECT unnest([capitaine_commune, patron_pecheur_commune, carte_autorisation_commune]) AS town
    FROM cards
)
WHERE trim(town, ' ') <> ''
UNION ALL SELECT 'Non renseignée', true
