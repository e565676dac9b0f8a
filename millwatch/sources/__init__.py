"""Readers for the plant's tables, exports and API requests, and storage for job output tables."""
