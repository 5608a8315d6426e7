"""DataFrame -> DataFrame operators over change frames and current tables."""
