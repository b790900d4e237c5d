"""Schemas, readers, writers and model storage."""
