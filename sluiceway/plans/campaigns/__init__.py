"""Reports on the customer and mailing list snapshots used to run campaigns."""
