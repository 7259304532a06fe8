"""Skew-tolerant DataFrame operators shared by the loaders and reports."""
