"""Temperature models, and the jobs that evaluate and calibrate forecasts."""
