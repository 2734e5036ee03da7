"""Process export requests into archive files and validate the delivered output."""
