"""Jobs: read a raw folder, compose operators, return or store results."""
