"""Readers and writers: raw extracts, the versioned table store, JSON export."""
