-- All columns but the surrogate keys, whose numbering is free.
SELECT campagne_id, frais_id, libelle AS nature_frais,
    coalesce(strftime(started, '%Y%m%d')::INT, -1) AS temps_key, carte_id, navire_id, montant
FROM fee_lines
