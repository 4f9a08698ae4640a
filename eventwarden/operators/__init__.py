"""Core analytics, implemented as DataFrame transformations."""
