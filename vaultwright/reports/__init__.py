"""Current-state views, marts and the sales reports built on them."""
