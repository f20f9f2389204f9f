"""School registry history, code changes and duplicate registrations."""
