"""Reusable relational operators built from DataFrame primitives: de-duplication,
hourly unpivot, grid-partitioned radius and nearest-neighbour joins, top-k."""
