"""Statistical models fitted on the clinical tables."""
