"""End-to-end batch jobs. Each composes operators and commits its tables as a snapshot."""
