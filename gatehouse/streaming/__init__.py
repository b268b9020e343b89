"""Structured Streaming versions of the ingest, attendance, alert and sync jobs."""
