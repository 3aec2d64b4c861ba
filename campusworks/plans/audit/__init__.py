"""Audit trail queries: who changed which record, and when."""
