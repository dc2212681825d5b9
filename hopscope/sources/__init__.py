"""Readers for stored tables, capture files, text dumps and topology documents."""
