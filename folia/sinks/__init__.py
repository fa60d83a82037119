"""Writers for loose files on any Hadoop-style filesystem."""
