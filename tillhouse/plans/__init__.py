"""The shop's tables and reports as lazy DataFrame plans. Nothing here writes to storage."""
