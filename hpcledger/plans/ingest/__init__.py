"""Jobs that ingest dump files into a store and export stored tables."""
