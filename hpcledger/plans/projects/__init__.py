"""Jobs that produce project-level reports."""
