"""Readers for the input tables and files, and the store that jobs write to."""
