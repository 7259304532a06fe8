"""Jobs that report storage and quotas."""
