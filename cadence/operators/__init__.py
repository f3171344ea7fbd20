"""DataFrame -> DataFrame operators: velocity base, charts, catalogue, postcodes, archive, upkeep."""
