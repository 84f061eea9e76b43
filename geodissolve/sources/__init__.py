"""Reading inputs and writing products: tables, history, CSV and shapefiles."""
