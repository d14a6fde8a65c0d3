SELECT * FROM heaviest_charts
