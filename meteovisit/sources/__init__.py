"""Sources and sinks: landing tables, the warehouse, JDBC, report workbooks and the weather archive."""
