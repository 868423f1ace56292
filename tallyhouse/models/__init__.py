"""Lightweight models that impute missing table values or explain observed ones."""
