"""Readers: tables, text feeds, JSON messages, and streams over them."""
