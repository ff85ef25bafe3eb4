"""Dashboard datasets. Each is computed from a `Star`, so it works on both served and newly built star schemas."""
