SELECT * FROM main_engines
