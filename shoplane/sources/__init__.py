"""Scans, sinks and feed landing."""
