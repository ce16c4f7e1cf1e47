"""Statistical models of trips, speeds and demand, trained and scored with Spark."""
