"""Sources and sinks: the given tables, message topics as files, and table writers."""
