"""DataFrame transformations that implement the therapy domain logic."""
