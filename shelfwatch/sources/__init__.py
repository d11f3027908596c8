"""Sources and sinks: input tables, landing folders, saved API responses, JSON and CSV files."""
