"""Readers for the raw tables and files."""
