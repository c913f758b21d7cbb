"""Readers: raw dump and daily files, stored tables and day selections."""
