"""The staging layer: source rows, validated and deduplicated by key, with their full payload."""
