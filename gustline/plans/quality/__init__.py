"""Data quality checks for the weather service, the topic and the sensors."""
