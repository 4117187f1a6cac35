"""Machine learning models for delivery time, late-delivery risk and delivery zones."""
