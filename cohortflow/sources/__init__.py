"""Scans of the feeds and assumption tables, and table replacement."""
