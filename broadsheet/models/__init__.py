"""Models trained on the archive: section classification, topic clustering and volume forecasting."""
