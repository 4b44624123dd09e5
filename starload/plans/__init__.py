"""The roaming star schema and the load plans that populate and update it."""
