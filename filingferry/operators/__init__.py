"""DataFrame transformations that depend on schemas but not on storage locations."""
