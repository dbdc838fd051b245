"""Column expressions for calendar features, metrics and display formatting."""
