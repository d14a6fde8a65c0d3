SELECT * FROM prevalences
