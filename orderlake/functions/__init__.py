"""Column-level building blocks: JSON judging, keys, geometry, seeded randomness."""
