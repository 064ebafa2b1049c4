"""DataFrame-to-DataFrame transformations. Publishing outputs is handled by ``plans``."""
