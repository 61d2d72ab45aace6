"""Jobs that ingest deliveries and build the area and branch reports."""
