"""Word segmentation for text without spaces, and discovery of out-of-vocabulary words."""
