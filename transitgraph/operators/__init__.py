"""DataFrame transformations that turn stop events into graphs."""
