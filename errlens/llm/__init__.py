"""Training-data operators over document tables: counting, cleaning, matching, packing."""
