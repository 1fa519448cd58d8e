"""DataFrame operators of the monitoring pipeline, grouped by concern."""
