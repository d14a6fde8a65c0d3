SELECT * EXCLUDE (deceased) FROM charts WHERE deceased IS NOT TRUE
