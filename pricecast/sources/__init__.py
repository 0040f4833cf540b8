"""Explicit schemas, readers, output tables and shared scratch storage."""
