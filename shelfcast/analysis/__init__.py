"""DataFrame transformations that compute statistics on time series and forecasts."""
