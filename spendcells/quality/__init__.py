"""Data quality reports for the raw feed, the customer master and the segments."""
