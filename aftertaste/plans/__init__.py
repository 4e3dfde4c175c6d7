"""Query plan utilities shared by the operators: size checks, skew-resistant joins, ranking and lineage truncation."""
