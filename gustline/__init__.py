"""Wind statistics and forecasts from weather-station reports, on Apache Spark."""

__version__ = "0.1.0"
