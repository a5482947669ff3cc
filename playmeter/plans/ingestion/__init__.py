"""Ingestion of raw API responses into the silver layer: archiving, collectors, delivery audits and repairs."""
