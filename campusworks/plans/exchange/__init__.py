"""Data import and export: bulk loads, spreadsheet imports, exports and ad hoc SQL."""
