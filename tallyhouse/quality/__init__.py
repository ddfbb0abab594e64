"""Data quality checks for each warehouse layer. They report failures but never raise or fix data."""
