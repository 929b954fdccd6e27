WITH properties AS (
    SELECT *, json_type(element, '$.campagne_' || field) AS kind,
        json_extract_string(element, '$.campagne_' || field) AS spelt,
        CASE WHEN field LIKE '%id' THEN kind = 'VARCHAR'
             WHEN field LIKE 'date%' THEN regexp_full_match(spelt, '\d{4}-\d\d-\d\d')
                 AND TRY_CAST(spelt AS DATE) >= DATE '0001-01-01'
             WHEN kind = 'VARCHAR' THEN regexp_full_match(spelt, '-?\d+(\.\d+)?')
             ELSE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') END AS accepted,
        if(accepted, spelt, NULL) AS kept
    FROM (
        SELECT *, unnest(['id', 'carte_id', 'date_debut', 'date_fin', 'jours_mer', 'recette',
                          'depense', 'benefice']) AS field
        FROM page_elements
        WHERE dataset = 'campagne_peche' AND json_type(element) = 'OBJECT'
    )
)
SELECT portal_id, snapshot_id, page_no, record_no,
    max(kept) FILTER (field = 'id') AS campagne_id,
    max(kept) FILTER (field = 'carte_id') AS campagne_carte_id,
    max(kept) FILTER (field = 'date_debut')::DATE AS campagne_date_debut,
    max(kept) FILTER (field = 'date_fin')::DATE AS campagne_date_fin,
    max(kept) FILTER (field = 'jours_mer')::DOUBLE AS campagne_jours_mer,
    max(kept) FILTER (field = 'recette')::DOUBLE AS campagne_recette,
    max(kept) FILTER (field = 'depense')::DOUBLE AS campagne_depense,
    max(kept) FILTER (field = 'benefice')::DOUBLE AS campagne_benefice,
    count(*) FILTER (kind <> 'NULL' AND kept IS NULL)::INT AS bad_values
FROM properties
GROUP BY ALL
