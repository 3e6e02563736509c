"""Sinks of the millrace package."""
