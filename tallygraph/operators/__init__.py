"""Relational building blocks: counting, skew-safe pair joins, graph algorithms, sketches, change logs."""
