"""Functions of the surveillance loading library."""
