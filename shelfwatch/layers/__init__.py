"""DataFrame transformations for the warehouse layers: bronze, silver, gold, quality and briefing."""
