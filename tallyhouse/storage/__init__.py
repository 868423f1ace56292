"""Storage layer: published tables, JSON exports and scratch space."""
