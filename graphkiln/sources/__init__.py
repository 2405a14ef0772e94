"""File readers and writers for edge lists, exports and side outputs."""
