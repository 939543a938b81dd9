"""Approximate aggregations, graph analytics and statistical models for trip data."""
