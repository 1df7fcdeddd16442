"""Generic DataFrame operators with no song-specific logic.

Each takes and returns DataFrames, and is designed to handle heavily skewed keys.
"""
