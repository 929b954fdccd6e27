WITH listed AS (
    SELECT concat(
        'dwh.FAIT_CARTE=', (SELECT count(*) FROM cards),
        ';dwh.DIM_PERSONNE=', (SELECT count(*) + 1 FROM persons),
        ';dwh.DIM_NAVIRE=', (SELECT count(*) + 1 FROM vessels),
        ';dwh.DIM_MOTEUR=', (SELECT count(*) + 1 FROM engines),
        ';dwh.FAIT_CAPTURE=', (SELECT count(*) FROM captures),
        ';dwh.PONT_CAPTURE_ZONE=', (SELECT count(*) FROM capture_zones),
        ';dtm_performance_campagnes.DTM_PERFORMANCE_CAMPAGNE=', (SELECT count(*) FROM campaigns),
        ';dtm_performance_campagnes.DTM_CAPTURE_CAMPAGNE=', (
            SELECT count(DISTINCT [capture_campagne_id, capture_categorie_code,
                if(capture_categorie_code IS NULL, NULL, left(capture_produit, 400))])
            FROM captures WHERE capture_campagne_id IS NOT NULL),
        ';dtm_performance_campagnes.DTM_FRAIS_CAMPAGNE=', (SELECT count(*) FROM fee_lines)
    ) AS counts
)
SELECT counts, left(sha1(counts), 12) AS fingerprint FROM listed
