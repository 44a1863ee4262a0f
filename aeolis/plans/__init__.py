"""Pipeline stages and named jobs composed from the operators."""
