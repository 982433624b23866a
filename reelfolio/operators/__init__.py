"""DataFrame transformations that the plans compose into jobs."""
