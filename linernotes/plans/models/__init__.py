"""Models for missing-tag prediction, audio similarity and next-day like forecasting."""
