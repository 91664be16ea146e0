"""Customer segmentation by recency, frequency and monetary value (RFM)."""
