"""Data marts and reports for warehouse consumers."""
