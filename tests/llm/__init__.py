"""Tests for the corpus operators. All text, names and credentials are synthetic."""
