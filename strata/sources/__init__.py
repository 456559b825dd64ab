"""Sources and sinks: schemas, raw-table readers, extract parsing, table storage."""
