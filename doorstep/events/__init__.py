"""Order lifecycle messages: their format, and batch jobs over the retained topic."""
