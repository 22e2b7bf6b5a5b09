"""Data quality checks for each layer. Errors block publication; warnings are only reported."""
