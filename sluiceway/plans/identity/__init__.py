"""Identity resolution: link records that belong to the same person."""
