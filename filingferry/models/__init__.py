"""Models for transfer planning: size, duration, failure risk, volume and usage anomalies."""
