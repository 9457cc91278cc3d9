"""End-to-end batch jobs. Each has a ``run`` function that the CLI calls."""
