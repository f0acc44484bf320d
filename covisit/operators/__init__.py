"""DataFrame transformations for visits, similarities, factors and rankings."""
