"""Jobs that combine operators with reads, validation and writes to form complete pipeline steps."""
