"""DataFrame transformations that make up the load pipeline."""
