"""Writers that replace existing output atomically, so readers never see a partial write."""
