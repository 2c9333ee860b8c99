"""Statistical models of prices, volumes and logs."""
