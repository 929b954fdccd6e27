-- The true counts that approx_distinct_activity estimates.
SELECT capture_categorie_code AS categorie_code, annee,
    count(DISTINCT capture_campagne_id) AS campaigns, count(DISTINCT capitaine_id) AS captains
FROM captures
WHERE capture_categorie_code IS NOT NULL AND annee IS NOT NULL
GROUP BY capture_categorie_code, ROLLUP (annee)
