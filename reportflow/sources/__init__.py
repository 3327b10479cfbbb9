"""Sources and sinks: job events, report lines, destination tables, TSV export."""
