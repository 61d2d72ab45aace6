"""Entity resolution for teacher names."""
