"""Jobs that report on batch jobs and queues."""
