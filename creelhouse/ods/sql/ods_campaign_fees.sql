SELECT * FROM fee_amounts
