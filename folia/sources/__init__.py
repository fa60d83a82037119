"""Readers and writers: file listings, decoded images, frame streams."""
