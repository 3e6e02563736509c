"""Functions of the millrace package."""
