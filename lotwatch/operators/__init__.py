"""DataFrame transformations. None depends on the current time or modifies a store."""
