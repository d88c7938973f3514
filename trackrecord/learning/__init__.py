"""Model fitting and search: risk factors, forecasting, portfolio allocation and model similarity."""
