"""Readers of the source tables and writers of published reports."""
