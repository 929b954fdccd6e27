SELECT *, weight / nullif(superficie_km2, 0) AS weight_per_km2
FROM (
    SELECT zone_peche_id, annee, coalesce(sum(shared_kilos), 0) AS weight,
        count(DISTINCT capitaine_id) AS captains,
        (SELECT sum(carroyage_superficie_nv_carroyage_km2)::DOUBLE FROM cells
         WHERE coarroyage_zone_peche_id = zone_peche_id) AS superficie_km2
    FROM zone_shares
    WHERE annee IS NOT NULL
    GROUP BY zone_peche_id, annee
)
