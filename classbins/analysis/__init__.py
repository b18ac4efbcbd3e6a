"""Reports on fitted bins: feature importance, baseline comparisons and cut point stability."""
