WITH originals AS (
    SELECT DISTINCT * EXCLUDE (row_hash)
        REPLACE (coalesce(campagne_frais_details, []) AS campagne_frais_details)
    FROM campagne_peche
),
changed AS (
    SELECT * EXCLUDE (delivery_id, extracted_at, received_at, row_hash)
        REPLACE (coalesce(campagne_frais_details, []) AS campagne_frais_details)
    FROM newest_deliveries
    EXCEPT
    SELECT * FROM originals
),
merged AS (
    SELECT changed.*, received_at AS integrated_at,
        if(campagne_id IN (SELECT campagne_id FROM originals), 'modified', 'new') AS change_kind
    FROM changed JOIN newest_deliveries USING (campagne_id)
    UNION ALL
    SELECT *, NULL, 'unchanged' FROM originals ANTI JOIN changed USING (campagne_id)
)
SELECT campagne_id, change_kind, integrated_at, campagne_carte_id, campagne_date_debut,
    campagne_date_fin, campagne_recette, campagne_depense, campagne_benefice,
    if(len(campagne_frais_details) = 1,
       list_sum(json_extract(to_json(campagne_frais_details[1]), '$.*')::DOUBLE[]), NULL) AS fees
FROM merged
