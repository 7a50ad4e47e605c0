"""Data quality checks across all deliveries and loads in the raw and standardized zones."""
