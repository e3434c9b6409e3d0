"""DataFrame transformations that validate, deduplicate, score and search events."""
