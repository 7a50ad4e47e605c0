"""Device-level views of the listings. A device is identified by a non-null brand and a non-null model."""
