-- All columns but the surrogate keys, whose numbering is free.
SELECT carroyage_id, carroyage_commune AS commune, carroyage_eth AS eth,
    carroyage_zone_peche AS zone_ancienne, carroyage_nouvelle_zone_peche AS zone_nouvelle,
    coarroyage_zone_peche_id AS zone_peche_id_associe,
    EXISTS (FROM capture_zones WHERE zone_peche_id = coarroyage_zone_peche_id) AS zone_known,
    carroyage_superficie_nv_carroyage_km2::DOUBLE AS superficie_km2
FROM cells
