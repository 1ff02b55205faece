"""Readers and parsers for the event sources: the typed log, CSV exports and the message feed."""
