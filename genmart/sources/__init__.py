"""Scans and sinks: landed tables, delivery archives, CSV exchange files and stored tables."""
