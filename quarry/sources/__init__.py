"""Readers and writers for the raw and published forms of the data."""
