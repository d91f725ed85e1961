"""Structured Streaming jobs over the RSVP change feed."""
