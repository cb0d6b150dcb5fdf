"""DataFrame -> DataFrame operators of the market-sentiment workload."""
