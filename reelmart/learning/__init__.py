"""Models that impute missing catalogue values and cluster films and people."""
