"""Readers for raw inputs, and writers for scratch tables and published outputs."""
