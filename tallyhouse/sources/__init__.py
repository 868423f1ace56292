"""Readers that parse each source file into typed records or reject the entire file."""
