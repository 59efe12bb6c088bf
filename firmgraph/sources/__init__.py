"""Sources and sinks: uploaded CSV files, loose archived page files, search payloads, typed tables."""
