"""Writers for graph text files and incrementally updated tables."""
