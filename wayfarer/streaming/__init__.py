"""Structured Streaming forms: landed feeds kept current, trip tracking, live refreshes."""
