"""Relational building blocks: rollups at each session grain, attribution,
funnels, sessionization, data quality, identity and approximate summaries."""
