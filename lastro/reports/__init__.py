"""Financial reports. Each takes a ledger, either stored or derived directly from the raw feeds."""
