"""Sources of the millrace package."""
