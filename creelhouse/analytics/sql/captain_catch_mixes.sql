-- The vectors that fisher_catch_profiles groups.
SELECT capitaine_id, capture_categorie_code AS categorie_code, sum(kilos) AS weight
FROM captures
WHERE capitaine_id IS NOT NULL AND capture_categorie_code IS NOT NULL AND kilos > 0
GROUP BY ALL
