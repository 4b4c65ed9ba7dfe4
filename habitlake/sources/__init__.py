"""Sources and sinks: stored tables, staging CSV, workbooks, topics, catalog namespaces, JDBC."""
