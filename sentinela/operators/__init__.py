"""Operators of the surveillance loading library."""
