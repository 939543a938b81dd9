"""Data quality checks for vendor deliveries and the transformations applied in each layer."""
