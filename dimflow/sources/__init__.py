"""Sources and sinks: raw tables, typed loads with quarantine, CSV deliveries."""
