"""Review text mining: segmentation, word clouds and word statistics."""
