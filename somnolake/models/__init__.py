"""Risk, forecast, segmentation and anomaly models, trained on pseudonymised data."""
