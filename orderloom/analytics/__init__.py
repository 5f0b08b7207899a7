"""Analytics on the combined monthly files: order lines, sales, estimates and models."""
