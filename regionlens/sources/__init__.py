"""Readers and writers: event shards, the lookup, flat files and tables."""
