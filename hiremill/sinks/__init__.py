"""Writers for dated files, stored tables and serving tables."""
