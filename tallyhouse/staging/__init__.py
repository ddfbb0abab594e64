"""The staging layer: deduplicated, cleaned source data with the definitions all reports share.

Staging drops duplicates, rows dated after the analysis date, and PII. Other anomalous rows are
kept, and are counted by the data quality checks.
"""
