"""Streaming of the millrace package."""
