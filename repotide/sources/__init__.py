"""Sources and sinks: landed API responses and the four raw tables."""
