"""Bulk record changes that preserve keys, referential integrity and the audit trail."""
