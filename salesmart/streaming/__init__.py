"""Structured Streaming jobs that keep the current sales load and the tables
derived from it up to date as receipt lines arrive."""
