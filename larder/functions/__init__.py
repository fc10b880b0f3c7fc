"""Shared column rules, status handling, text, geometry, ordered helpers and connected groups."""
