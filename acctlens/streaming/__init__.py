"""Structured Streaming jobs over the login log, attempts and order lines."""
