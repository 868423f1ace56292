"""Validating, replaying and auditing the ordered product change logs."""
