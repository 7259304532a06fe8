"""Jobs that replay the inputs as streams, with a stop and a restart."""
