SELECT date_id, count(campagne_id) AS campaigns, count(DISTINCT capitaine_id) AS captains,
    (SELECT count(*) FROM campaigns WHERE started <= date_id AND ended IS NULL) AS open_without_end
FROM calendar LEFT JOIN campaigns ON date_id BETWEEN started AND ended
GROUP BY date_id
