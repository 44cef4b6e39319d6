"""Scheduled jobs that orchestrate the other packages and persist their results."""
