"""Column expressions and vectorised model fitting functions used by the operators."""
