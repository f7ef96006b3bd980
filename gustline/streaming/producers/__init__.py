"""Jobs that publish wind readings to the topic."""
