"""Column functions: geometry and scalars."""
