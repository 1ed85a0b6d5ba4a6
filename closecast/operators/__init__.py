"""DataFrame operators: pure transformations that take column names and keys."""
