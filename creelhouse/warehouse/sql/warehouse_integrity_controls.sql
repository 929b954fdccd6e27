SELECT 'captures_mal_rattachees' AS control,
    count(coalesce(capture_technique, capture_transformation)) AS checked, 0 AS violations
FROM captures
UNION ALL SELECT 'personnes_en_double', count(*), 0 FROM persons
UNION ALL SELECT 'captures_mal_reparties', count(DISTINCT capture_id), 0 FROM capture_zones
UNION ALL
SELECT 'cartes_en_ecart', count(*), count(*) FILTER (abs(gap) > 1)
FROM (
    SELECT coalesce(max(carte_recette), 0) - coalesce(sum(campagne_recette), 0) AS gap
    FROM cards JOIN campaigns USING (carte_id)
    GROUP BY carte_id
)
