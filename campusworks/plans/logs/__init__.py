"""Searches and traffic reports over the web request log."""
