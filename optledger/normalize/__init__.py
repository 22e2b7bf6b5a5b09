"""Per-feed rules for normalizing raw rows to the ten-column staging schema."""
