"""Output storage. Data is never overwritten: new files are written first, then published by reference."""
