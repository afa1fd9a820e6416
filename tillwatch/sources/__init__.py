"""Definitions, readers and writers for the feeds that head office receives."""
