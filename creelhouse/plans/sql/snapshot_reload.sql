-- Leaves out the seconds, which are measured.
WITH latest AS (
    SELECT portal_id, max(snapshot_id) AS snapshot_id FROM downloads WHERE succeeded GROUP BY 1
),
served AS (
    SELECT * FROM page_elements JOIN latest USING (portal_id, snapshot_id) JOIN datasets USING (dataset)
),
loaded AS (
    SELECT dataset, json_extract_string(element, '$.' || id_property) AS id,
        if(json_type(element, '$.' || list_property) = 'ARRAY',
           json_extract(json_extract(element, '$.' || list_property), '$[*]'), []) AS listed
    FROM served
    WHERE json_type(element, '$.' || id_property)
        IN (if(list_property IS NULL, 'BIGINT', 'VARCHAR'), if(list_property IS NULL, 'UBIGINT', ''))
    QUALIFY row_number() OVER (PARTITION BY dataset, id ORDER BY portal_id, page_no, record_no) = 1
),
items AS (SELECT dataset, id, len(listed) AS siblings, unnest(listed) AS item FROM loaded),
children AS (
    SELECT DISTINCT dataset, id, json_extract_string(item, path) AS child
    FROM items JOIN (
        VALUES ('navire_peche_anonymise', '$.id'), ('pecheur_anonymise', '$.code'),
            ('capture_peche', '$.zone_peche_id')
    ) AS child_keys(dataset, path) USING (dataset)
    WHERE json_type(item, path) = 'VARCHAR'
    UNION ALL
    SELECT dataset, id, fee
    FROM items, unnest([
        'mat', 'glace', 'vivre', 'appats', 'divers', 'stockage', 'carburant', 'petit_mat',
        'lubrifiant', 'commerciaux', 'exceptionnel', 'entretien_bateau', 'entretien_moteur'
    ]) AS fees(fee)
    WHERE dataset = 'campagne_peche' AND siblings = 1 AND (
        json_type(item, '$.' || fee) = 'DOUBLE'
        OR regexp_full_match(json_extract_string(item, '$.' || fee), '-?\d+(\.\d+)?'))
)
SELECT run_no, dataset,
    (SELECT count(*) FROM parsed_pages AS p JOIN latest USING (portal_id, snapshot_id)
     WHERE p.dataset = d.dataset AND run_no = 1) AS pages,
    (SELECT count(*) FROM served WHERE served.dataset = d.dataset) AS json_rows,
    (SELECT count(*) FROM loaded WHERE loaded.dataset = d.dataset) AS loaded_rows,
    if(list_property IS NULL, NULL,
       (SELECT count(*) FROM children WHERE children.dataset = d.dataset)) AS child_rows
FROM datasets AS d, (VALUES (1), (2)) AS runs(run_no)
