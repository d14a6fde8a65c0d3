SELECT * EXCLUDE (risk_tier, deceased) FROM charts
