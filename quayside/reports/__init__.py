"""Read-only checks on landed files, job runs and output."""
