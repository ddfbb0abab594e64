"""Readers for the shop's export, and storage for tables, reports and checkpoints."""
