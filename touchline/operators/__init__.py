"""Core DataFrame transformations for attribution."""
