"""Pre-load data quality checks on the sources, and audits of the load results."""
