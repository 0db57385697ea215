"""Readers and writers: stored tables, API answers, CSV exports and message sinks."""
