"""DataFrame transformations. They do not read source tables or publish output."""
