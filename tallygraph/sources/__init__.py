"""Readers and writers: stored tables, text and binary files, pattern sets."""
