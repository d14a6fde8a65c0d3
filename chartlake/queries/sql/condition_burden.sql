SELECT * FROM burdens
