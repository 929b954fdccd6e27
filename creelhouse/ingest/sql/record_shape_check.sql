WITH vetted AS (
    SELECT *, '$.' || list_property AS path, CASE
        WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN coalesce(json_type(element, '$.' || id_property), 'NULL') = 'NULL' THEN 'missing_id'
        WHEN json_type(element, path) NOT IN ('NULL', 'ARRAY') THEN 'not_list'
        WHEN len([t FOR t IN json_type(json_extract(element, path), '$[*]') IF t <> 'OBJECT']) > 0
            THEN 'element_not_object'
        WHEN dataset = 'campagne_peche' AND json_array_length(element, path) > 1
            THEN 'several_fee_objects' END AS reason
    FROM page_elements JOIN datasets USING (dataset)
)
SELECT portal_id, snapshot_id, dataset, page_no, record_no, reason
FROM vetted
WHERE reason IS NOT NULL
