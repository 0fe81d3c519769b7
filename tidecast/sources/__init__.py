"""Sources and sinks: raw tables, vendor deliveries, and the series-partitioned store."""
