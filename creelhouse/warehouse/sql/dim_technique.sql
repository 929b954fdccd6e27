-- All columns but the surrogate keys, whose numbering is free.
SELECT DISTINCT left(capture_technique, 200) AS technique,
    left(capture_transformation, 200) AS transformation, false AS is_unknown
FROM capture_peche
WHERE capture_technique IS NOT NULL OR capture_transformation IS NOT NULL
UNION ALL SELECT 'Inconnue', 'Inconnue', true
