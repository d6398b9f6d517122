"""Load and maintain the stored event and campaign tables."""
