"""Command-line entry points (``python -m quarry.jobs.<name> --help``)."""
