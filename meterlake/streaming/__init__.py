"""Structured Streaming jobs.

No job sets a watermark, so late trips and messages update the results instead of being dropped.
"""
