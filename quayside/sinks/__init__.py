"""Writers for stored tables, named files, conformed extracts, workbooks and manifests."""
