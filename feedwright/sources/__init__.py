"""List and read the data delivered by providers."""
