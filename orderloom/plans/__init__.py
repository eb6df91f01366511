"""Batch jobs that combine operators with I/O and are safe to rerun."""
