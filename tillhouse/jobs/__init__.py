"""Batch jobs that maintain the stored tables. Each is safe to rerun after any interruption."""
