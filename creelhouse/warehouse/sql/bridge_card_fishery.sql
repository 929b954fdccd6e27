-- All columns but the surrogate keys, whose numbering is free.
SELECT carte_id, code FROM card_fisheries
