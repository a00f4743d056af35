"""Staging: clean each table independently, before any joins."""
