-- All columns but the surrogate keys, whose numbering is free.
SELECT *,
    (SELECT string_agg(left(carroyage_commune, 100), ', ' ORDER BY carroyage_commune)
     FROM cells WHERE coarroyage_zone_peche_id = zone_peche_id) AS communes,
    (SELECT sum(carroyage_superficie_nv_carroyage_km2)::DOUBLE
     FROM cells WHERE coarroyage_zone_peche_id = zone_peche_id) AS superficie_km2
FROM (SELECT zone_peche_id, max(label) AS label FROM capture_zones GROUP BY ALL)
UNION ALL SELECT NULL, 'Zone inconnue', NULL, NULL
