"""Machine learning models for tweet classification and product segmentation."""
