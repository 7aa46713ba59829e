"""Sales models: forecasting, segmentation, brand entity resolution and trade group imputation."""
