"""Generic DataFrame transformations, parameterized by column name with no product logic."""
