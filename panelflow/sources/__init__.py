"""Sources and sinks: stored tables, API pages, landed layers, report files, JDBC."""
