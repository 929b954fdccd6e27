SELECT * FROM chains
