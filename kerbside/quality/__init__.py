"""Data quality checks for invalid values, duplicate keys and feed mismatches that would silently distort the KPIs."""
