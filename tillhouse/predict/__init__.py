"""Predictive analytics: customer segmentation and models, recommendations, forecasting and fraud detection."""
