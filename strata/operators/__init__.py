"""Generic DataFrame operators: lineage, validation, dedupe, scans, SCDs, joins, estimates."""
