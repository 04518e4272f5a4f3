"""Continuous landing of journal files with Structured Streaming."""
