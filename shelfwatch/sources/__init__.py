"""Sources and sinks: stored tables, fetched payloads, topics and the request log."""
