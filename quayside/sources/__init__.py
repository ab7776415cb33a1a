"""Readers: stored tables, landing folders, extracts, workbooks, response pages, manifests."""
