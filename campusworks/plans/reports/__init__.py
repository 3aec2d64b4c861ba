"""Grade and sales reports: rollups, cubes, pivots and stored summaries."""
