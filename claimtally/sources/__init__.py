"""Read typed tables and CSV input files, and publish results."""
