"""Readers and writers for uploads, intermediate tables and deliverables."""
