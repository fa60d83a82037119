"""Structured Streaming jobs over camera frames landed as files."""
