"""Composite plans: nested per-link reports and the request-to-report paths."""
