"""Sources of the surveillance loading library."""
