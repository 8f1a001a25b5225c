"""Table scans with declared schemas, and CSV exports."""
