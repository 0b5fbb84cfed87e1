"""Structured Streaming jobs over landed sales rows and arriving drop files."""
