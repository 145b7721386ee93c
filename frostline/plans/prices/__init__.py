"""Price change feed jobs: current prices, price history and point-in-time lookups."""
