"""Generic, feed-independent DataFrame operations. All remain parallel under key skew."""
