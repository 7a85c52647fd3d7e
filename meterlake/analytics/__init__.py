"""Trends, seasonality, rankings, sketches and models for the dashboards.

Every function expects cleansed trips (see ``operators.cleansing.complete_trips``), reduces them
with a map-side aggregation first, and does its remaining work on the aggregate.
"""
