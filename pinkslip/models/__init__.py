"""Models trained on layoff events for imputation, company segmentation and forecasting."""
