SELECT 'DIM_TEMPS' AS table_name, count(*) + 1 AS row_count FROM calendar
UNION ALL
SELECT 'DIM_COMMUNE', count(DISTINCT nullif(trim(town, ' '), '')) + 1
FROM (
    SELECT unnest([capitaine_commune, patron_pecheur_commune, carte_autorisation_commune]) AS town
    FROM cards
)
UNION ALL SELECT 'DIM_PERSONNE', count(*) + 1 FROM persons
UNION ALL SELECT 'DIM_CARTE', count(*) + 1 FROM cards
UNION ALL SELECT 'DIM_NAVIRE', count(*) + 1 FROM vessels
UNION ALL SELECT 'DIM_MOTEUR', count(*) + 1 FROM engines
UNION ALL
SELECT 'DIM_ESPECE', count(DISTINCT [capture_categorie_code, left(capture_produit, 400)]) + 1
FROM capture_peche WHERE capture_categorie_code IS NOT NULL
UNION ALL
SELECT 'DIM_TECHNIQUE',
    count(DISTINCT [left(capture_technique, 200), left(capture_transformation, 200)]) + 1
FROM capture_peche WHERE coalesce(capture_technique, capture_transformation) IS NOT NULL
UNION ALL SELECT 'DIM_ZONE_PECHE', count(DISTINCT zone_peche_id) + 1 FROM capture_zones
UNION ALL SELECT 'DIM_CARROYAGE', count(*) FROM cells
UNION ALL SELECT 'DIM_PECHERIE', count(DISTINCT code) + 1 FROM card_fisheries
UNION ALL SELECT 'FAIT_CARTE', count(*) FROM cards
UNION ALL SELECT 'FAIT_CAMPAGNE', count(*) FROM campaigns
UNION ALL SELECT 'FAIT_CAPTURE', count(*) FROM captures
UNION ALL SELECT 'FAIT_FRAIS', count(*) FROM fee_lines
UNION ALL SELECT 'PONT_CAPTURE_ZONE', count(*) FROM capture_zones
UNION ALL SELECT 'PONT_CARTE_PECHERIE', count(*) FROM card_fisheries
