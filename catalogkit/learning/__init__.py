"""Machine learning jobs for the catalog: predictions, topic discovery, recommendations and record linkage."""
