"""Streaming of the surveillance loading library."""
