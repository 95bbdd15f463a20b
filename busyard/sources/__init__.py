"""Sources and sinks: declared-schema table reads, CSV, XML workbooks, JSON, JDBC."""
