"""Import plans: many jobs routed, read, cast and merged per destination in one pass."""
