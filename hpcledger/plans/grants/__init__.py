"""Jobs that track and report on compute and storage grants."""
