"""Writers: parts, loads, staging tables, CSV exports and part archives."""
