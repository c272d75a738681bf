"""Entity resolution for account holders: latest records, duplicates, clusters and reissues."""
