"""Data quality checks for inputs and reconciliations of job outputs."""
