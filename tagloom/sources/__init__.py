"""Readers for line files, tag tables and exported shards."""
