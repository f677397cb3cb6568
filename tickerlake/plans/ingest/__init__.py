"""Ingestion of landed vendor data into the lake and then the raw tables, plus the end-to-end daily pipeline."""
