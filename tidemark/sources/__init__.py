"""Readers: table folders, landed files, raw lines, notifications and manifests."""
