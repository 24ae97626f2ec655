"""Change data capture (CDC) jobs that update the lake, and reports on the change feeds."""
