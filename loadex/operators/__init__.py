"""DataFrame transforms: parsing feeds, binding fields, formatting rows, inserting records."""
