"""Transfers between students, and paid enrollments."""
