"""Sources and sinks: landed tables, API page flattening, CSV staging, stored tables."""
