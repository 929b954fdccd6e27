-- All columns but the surrogate keys, whose numbering is free.
SELECT navire_id, moteur_id, left(usage, 200) AS usage_moteur, left(marque, 200) AS marque,
    left(carburant, 60) AS carburant
FROM engines
UNION ALL SELECT NULL, NULL, 'Inconnu', 'Inconnue', 'Inconnu'
