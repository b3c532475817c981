"""Models trained on ratings: prediction, recommendation, segmentation and anomaly detection."""
