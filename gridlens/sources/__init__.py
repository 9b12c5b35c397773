"""Sources and sinks: landed raw tables, paged feed payloads, keyed table writes."""
