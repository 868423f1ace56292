"""Batch jobs: load a delivery into a table, then write its reports."""
