"""Plans of the surveillance loading library."""
