"""Readers and writers: log folders, text files, versioned tables and key/value stores."""
