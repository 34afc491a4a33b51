"""Reading and writing: text files as lines, catalog tables, and text sinks."""
