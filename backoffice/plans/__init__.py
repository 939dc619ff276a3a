"""The data products: reporting views, exception lists, roll-ups and the feed."""
