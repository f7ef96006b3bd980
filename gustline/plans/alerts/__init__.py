"""Alert delivery and alert quality reports."""
