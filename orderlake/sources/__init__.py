"""Raw input readers and table abstractions for the lake."""
