"""Structured Streaming form of landing-file ingestion."""
