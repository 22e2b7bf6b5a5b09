"""Generic DataFrame transformations with no consent-specific logic."""
