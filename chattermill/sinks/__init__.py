"""Output sinks: the JSON Lines archive, the statistics index and keyed tables."""
