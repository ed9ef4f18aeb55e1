"""Structured Streaming jobs over purchase upload files arriving in a landing folder."""
