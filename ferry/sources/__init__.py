"""Sources and sinks: Avro files, catalog tables, CSV and text output, connectors."""
