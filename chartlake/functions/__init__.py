"""Column expressions: JSON access, strict type casting and clinical definitions."""
