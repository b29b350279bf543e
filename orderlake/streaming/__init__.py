"""Structured Streaming ingestion of a mailbox folder."""
