WITH loaded AS (
    SELECT dataset, element, json_extract_string(element, '$.' || id_property) AS id
    FROM page_elements
    JOIN datasets USING (dataset)
    JOIN (
        SELECT portal_id, max(snapshot_id) AS snapshot_id FROM downloads WHERE succeeded GROUP BY 1
    ) USING (portal_id, snapshot_id)
    WHERE json_type(element, '$.' || id_property) = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY dataset, id ORDER BY portal_id, page_no, record_no) = 1
),
linked AS (
    SELECT dataset, id,
        if(json_type(element, path) = 'VARCHAR', json_extract_string(element, path), NULL) AS link,
        json_extract_string(element, '$.capture_poids_entier_total') AS spelt,
        if(json_type(element, '$.capture_poids_entier_total') = 'DOUBLE'
           OR regexp_full_match(spelt, '-?\d+(\.\d+)?'), spelt, NULL)::DOUBLE AS kilos
    FROM loaded JOIN (
        VALUES ('pecheur_anonymise', '$.capitaine_id'), ('campagne_peche', '$.campagne_carte_id'),
            ('capture_peche', '$.capture_campagne_id')
    ) AS links(dataset, path) USING (dataset)
)
SELECT trip.id AS campagne_id, card.id AS carte_id, card.link AS capitaine_id,
    count(haul.id) AS nombre_captures, sum(haul.kilos) AS poids_capture_total
FROM linked AS trip
LEFT JOIN linked AS card ON card.dataset = 'pecheur_anonymise' AND card.id = trip.link
LEFT JOIN linked AS haul ON haul.dataset = 'capture_peche' AND haul.link = trip.id
WHERE trip.dataset = 'campagne_peche'
GROUP BY ALL
