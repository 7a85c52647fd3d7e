"""Reusable DataFrame transformations for the lake's jobs and reports."""
