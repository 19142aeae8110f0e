"""DataFrame-to-DataFrame operators: grid, exact neighbours, k-center and frequent items."""
