"""Models trained on airplay data: station formats, recommendations, forecasting and anomaly detection."""
