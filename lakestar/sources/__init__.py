"""Source file readers, and table readers and writers."""
