SELECT campagne_id, capture_value, fees, wages, campagne_recette - capture_value AS revenue_gap,
    campagne_depense - coalesce(fees, 0) - coalesce(wages, 0) AS expense_gap
FROM (
    SELECT *,
        (SELECT sum(capture_valeurxpf) FROM captures WHERE capture_campagne_id = c.campagne_id)
            AS capture_value,
        (SELECT sum(montant) FROM fee_amounts WHERE campagne_id = c.campagne_id) AS fees,
        list_sum([campagne_salaire_matelots, campagne_salaire_patron, campagne_charges_sociales])
            AS wages
    FROM campaigns AS c
)
