"""Dashboard generation: storing query results, selecting chart types, preparing chart data and rendering HTML."""
