"""Models trained on sold order lines: sales forecasts, discount impact on margin, and loss risk."""
