SELECT control, figure AS mart_value, figure AS warehouse_value
FROM (
    SELECT 'campaigns', count(*) FROM campaigns
    UNION ALL SELECT 'fee_lines', count(*) FROM fee_lines
    UNION ALL SELECT 'captures', count(capture_campagne_id) FROM captures
    UNION ALL SELECT 'fees', sum(montant) FROM fee_lines
    UNION ALL SELECT 'revenue', sum(campagne_recette) FROM campaigns
) AS agreeing(control, figure)
UNION ALL SELECT 'weight_by_campaign', sum(kilos) FILTER (has_campaign), sum(kilos) FROM captures
UNION ALL
SELECT 'weight_by_species', sum(kilos) FILTER (capture_campagne_id IS NOT NULL), sum(kilos)
FROM captures
