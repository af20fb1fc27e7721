"""DataFrame -> DataFrame operators: validation, dedup, stations, raster, profiling."""
