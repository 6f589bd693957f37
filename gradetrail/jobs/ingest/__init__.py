"""Ingestion of the published workbooks and the register into typed tables."""
