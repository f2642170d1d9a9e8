"""DataFrame -> DataFrame operators over employment rows, profiles and requests."""
