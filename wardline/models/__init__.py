"""Statistical models of risk, cost, demand and identity."""
