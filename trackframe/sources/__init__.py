"""Readers and writers for directory trees, song files, tar archives, CSV and published tables."""
