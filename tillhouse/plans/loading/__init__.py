"""Jobs that ingest source data into the warehouse and merge it into the star schema."""
