"""Star schema dimension and fact tables used by the analyses."""
