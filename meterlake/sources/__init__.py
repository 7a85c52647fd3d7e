"""Readers and writers for files, lake layers, stored tables, the warehouse and databases."""
