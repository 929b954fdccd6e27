WITH declared_columns AS (
    SELECT 'navire_peche_anonymise' AS dataset, column_name AS property, column_type
    FROM (DESCRIBE navire_peche_anonymise)
    UNION ALL SELECT 'pecheur_anonymise', column_name, column_type FROM (DESCRIBE pecheur_anonymise)
    UNION ALL SELECT 'campagne_peche', column_name, column_type FROM (DESCRIBE campagne_peche)
    UNION ALL SELECT 'capture_peche', column_name, column_type FROM (DESCRIBE capture_peche)
    UNION ALL SELECT 'carroyage_peche', column_name, column_type FROM (DESCRIBE carroyage_peche)
),
properties AS (
    SELECT dataset, list_property, unnest(json_keys(element)) AS property,
        unnest(json_type(element, '$.*')) AS kind
    FROM page_elements JOIN datasets USING (dataset)
    WHERE json_type(element) = 'OBJECT'
)
SELECT dataset, property, column_type IS NOT NULL AS declared, count(*) AS present,
    count(*) FILTER (kind = 'NULL') AS null_values,
    count(*) FILTER (kind IN ('OBJECT', 'ARRAY')) AS nested_values,
    declared AND property IS DISTINCT FROM list_property AND nested_values > 0 AS residual
FROM properties LEFT JOIN declared_columns USING (dataset, property)
GROUP BY dataset, property, column_type, list_property
