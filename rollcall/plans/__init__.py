"""School-census recipes composed from the generic operators."""
