"""Segmentation and classification models, fitted by distributed passes over the products."""
