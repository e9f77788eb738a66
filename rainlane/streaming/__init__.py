"""Jobs that incrementally update stored tables as records arrive."""
