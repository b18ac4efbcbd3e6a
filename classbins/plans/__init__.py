"""Query plan utilities that bound task size, broadcast size and lineage regardless of data skew."""
