"""Admission, validation, loading and entity resolution for the panel of tracked titles."""
