"""Generic DataFrame transformations with no listing-specific logic."""
