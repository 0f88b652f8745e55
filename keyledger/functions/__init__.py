"""Column-expression helpers.  Each returns a Column, so Catalyst sees through it."""
