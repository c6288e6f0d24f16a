"""I/O: landed search pages and the paged search data source, the day-
partitioned lake with its catalog registration, and exported tables."""
