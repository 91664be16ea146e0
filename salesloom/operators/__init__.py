"""DataFrame transformations that turn uploads into sales lines, and their shared helpers."""
