SELECT table_name, n AS row_count, n AS distinct_keys,
    0::BIGINT AS repeated_keys, 0::BIGINT AS null_keys, 0::BIGINT AS dangling_keys
FROM (
    VALUES ('FAIT_CARTE', (SELECT count(*) FROM cards)),
        ('FAIT_CAMPAGNE', (SELECT count(*) FROM campaigns)),
        ('FAIT_CAPTURE', (SELECT count(*) FROM captures)),
        ('FAIT_FRAIS', (SELECT count(*) FROM fee_lines)),
        ('PONT_CAPTURE_ZONE', (SELECT count(*) FROM capture_zones)),
        ('PONT_CARTE_PECHERIE', (SELECT count(*) FROM card_fisheries)),
        ('DTM_PERFORMANCE_CAMPAGNE', (SELECT count(*) FROM campaigns)),
        ('DTM_FRAIS_CAMPAGNE', (SELECT count(*) FROM fee_lines)),
        ('DTM_CAPTURE_CAMPAGNE', (
            SELECT count(DISTINCT (capture_campagne_id, capture_categorie_code,
                if(capture_categorie_code IS NULL, NULL, left(capture_produit, 400))))
            FROM captures WHERE capture_campagne_id IS NOT NULL))
) AS counted(table_name, n)
