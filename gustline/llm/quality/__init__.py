"""Rule-based and model-based document quality assessment."""
