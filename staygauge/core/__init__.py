"""Domain-independent utilities: storage, skew-resistant joins and large-scale sorting."""
