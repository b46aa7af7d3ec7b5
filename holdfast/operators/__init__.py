"""DataFrame-to-DataFrame transformations. Reading and writing datasets is left to the caller."""
