"""Table schemas, readers and the stores of the six export tables."""
