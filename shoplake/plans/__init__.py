"""Models and reports composed from DataFrame operators (lazy; no actions)."""
