-- All columns but the surrogate keys, whose numbering is free.
SELECT capture_id, zone_peche_id, nb_zones, 1 / nb_zones AS facteur FROM capture_zones
