"""DataFrame transformations. None of them reads the system clock or an input path."""
