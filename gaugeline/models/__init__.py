"""Models trained on telemetry: isolation forests, classifiers, forecasting and clustering."""
