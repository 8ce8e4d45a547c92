"""Column expressions and MLlib feature stages used by the operators."""
