"""Readers for the input tables and the catalog."""
