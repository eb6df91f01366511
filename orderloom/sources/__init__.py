"""Readers and writers for order files, persisted tables and the published report."""
