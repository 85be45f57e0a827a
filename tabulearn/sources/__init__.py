"""Readers, declared schemas and schema validation."""
