"""The gold layer: conformed dimensions and the sales, sentiment and inventory fact tables."""
