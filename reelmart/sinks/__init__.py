"""Output sinks: the data lake, the warehouse layers and incrementally updated tables."""
