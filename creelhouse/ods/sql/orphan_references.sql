WITH refused_cards AS (
    SELECT carte_id, carte_autorisation_navire_id FROM cards
    ANTI JOIN vessels ON navire_id = carte_autorisation_navire_id
    WHERE carte_autorisation_navire_id IS NOT NULL
),
refused_campaigns AS (
    SELECT campagne_id, campagne_carte_id, if(carte_id IS NULL, 'missing', 'parent_refused')
    FROM campaigns
    WHERE campagne_carte_id IS NOT NULL
        AND (carte_id IS NULL OR carte_id IN (SELECT carte_id FROM refused_cards))
)
SELECT * FROM (
    SELECT 'pecheur_anonymise', *, 'missing' FROM refused_cards
    UNION ALL
    SELECT 'campagne_peche', * FROM refused_campaigns
    UNION ALL
    SELECT 'capture_peche', capture_id, capture_campagne_id,
        if(has_campaign, 'parent_refused', 'missing')
    FROM captures
    WHERE capture_campagne_id IS NOT NULL
        AND (NOT has_campaign OR capture_campagne_id IN (SELECT campagne_id FROM refused_campaigns))
) AS refused(table_name, record_id, parent_id, reason)
