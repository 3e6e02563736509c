"""Plans of the millrace package."""
