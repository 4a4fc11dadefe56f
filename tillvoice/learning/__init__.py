"""Machine learning models: text classification, theme clustering, segmentation, regression and forecasting."""
