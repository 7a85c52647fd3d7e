"""Batch jobs that read from and write to storage. Each takes its locations as arguments."""
