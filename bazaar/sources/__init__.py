"""Readers and writers: landed files, topics, landing CSV lines and catalog tables."""
