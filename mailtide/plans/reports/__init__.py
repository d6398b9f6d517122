"""Reports over the stored event and campaign tables."""
