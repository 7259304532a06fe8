"""Jobs that report compute usage."""
