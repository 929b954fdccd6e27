SELECT * FROM card_fisheries
