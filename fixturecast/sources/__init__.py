"""Sources and sinks: landed feeds, typed raw tables and stored tables."""
