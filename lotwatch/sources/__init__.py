"""Table definitions, readers and storage."""
