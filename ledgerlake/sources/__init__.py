"""Readers and loaders for raw deliveries: bronze tables, CSV ingest, snapshot ingest."""
