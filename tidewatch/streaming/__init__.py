"""Continuous jobs: feed landing, arrival-ordered alerting and streaming aggregates."""
