"""Column-expression building blocks: text repair, grade scale, keys, rounding."""
