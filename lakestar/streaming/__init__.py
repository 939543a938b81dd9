"""Structured Streaming jobs for the live trip feed and the corrections stream."""
