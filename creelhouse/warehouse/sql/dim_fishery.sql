-- All columns but the surrogate keys, whose numbering is free.
SELECT code, max(trim(nom, ' ')) AS nom, max(zone) AS zone, max(taille) AS taille_mini,
    max(periode) AS periode, max(quantite) AS quota
FROM card_fisheries
GROUP BY code
UNION ALL BY NAME SELECT 'Inconnue' AS nom
