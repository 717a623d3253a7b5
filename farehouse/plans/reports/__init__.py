"""Reports on the hand-off trips beyond the six marts. Each aggregates before applying window functions or joins."""
