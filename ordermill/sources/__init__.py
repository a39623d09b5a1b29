"""Sources and sinks: the warehouse tables, the CSV extract, landed delta files and JDBC."""
