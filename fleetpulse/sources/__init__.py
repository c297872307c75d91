"""Sources and sinks: declared schemas, table reads, writes and the run log."""
