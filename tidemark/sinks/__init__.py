"""Writers: keyed records, landed JSON, manifests, snapshots and clustered tables."""
