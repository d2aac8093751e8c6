"""Readers and writers for the station register, the raw feed and the flat export."""
