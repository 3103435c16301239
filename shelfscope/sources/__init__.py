"""Readers and writers for the raw retail tables and the published outputs."""
