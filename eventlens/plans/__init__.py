"""Jobs over the feed tables, one function per result."""
