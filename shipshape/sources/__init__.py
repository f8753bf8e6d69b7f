"""Sources and sinks: tables, shared work folders and CSV."""
