"""Data quality checks for the warehouse layers, and audits that diagnose problems in the raw tables."""
