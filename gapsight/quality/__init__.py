"""Data quality checks and profiling for the report's input tables."""
