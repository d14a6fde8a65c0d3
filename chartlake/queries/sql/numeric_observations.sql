SELECT * FROM numeric_rows WHERE category IN ('vital-signs', 'laboratory')
