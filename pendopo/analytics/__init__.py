"""Reports on receptions, gifts and weather, built on the lake's cleaning rules."""
