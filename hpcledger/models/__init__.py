"""Spark ML models trained on historical jobs: wait time, failure probability and size clusters."""
