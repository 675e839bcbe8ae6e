"""Structured Streaming jobs over landed video-detail pages."""
