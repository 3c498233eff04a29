"""Ingestion and health reports for the raw behaviour log."""
