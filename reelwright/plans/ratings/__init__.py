"""User ratings: preparation, baselines, co-rating neighbors and the factor model."""
