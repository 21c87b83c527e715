"""Writers: ordered tab-separated files, per-bucket files, appended reports, keyed tables."""
