"""Analyses and data-quality checks, implemented as DataFrame transformations."""
