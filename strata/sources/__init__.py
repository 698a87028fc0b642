"""Sources and sinks: extract tables, raw CSV deliveries and versioned warehouse storage."""
