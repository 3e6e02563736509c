"""Operators of the millrace package."""
