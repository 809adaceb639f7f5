"""End-to-end jobs over the activity archive, the ledger and the catalog."""
