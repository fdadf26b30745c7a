"""DataFrame operators: validation, the type-2 merge, offsets, dimension analytics and sampling."""
