"""Lazy DataFrame operators over order tables."""
