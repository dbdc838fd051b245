"""Reports on feed health, air quality and model accuracy."""
