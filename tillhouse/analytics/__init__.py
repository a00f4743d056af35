"""Business analytics implemented as DataFrame transformations, organised by subject area."""
