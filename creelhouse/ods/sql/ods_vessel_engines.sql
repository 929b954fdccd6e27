SELECT navire_id, moteur_id, usage, marque, carburant FROM engines
