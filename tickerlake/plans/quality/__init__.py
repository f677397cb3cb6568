"""Data-quality audits of the raw tables."""
