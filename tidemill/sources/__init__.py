"""Readers: change envelopes, topics, line streams, tagged files and text files."""
