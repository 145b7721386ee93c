"""Gateway message ingestion, raw table maintenance and dead-letter handling."""
