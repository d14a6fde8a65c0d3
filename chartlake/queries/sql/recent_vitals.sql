SELECT * FROM past_year_vitals
