SELECT capture_id, zone_peche_id, label FROM capture_zones
