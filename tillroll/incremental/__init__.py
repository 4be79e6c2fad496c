"""Tables that are updated incrementally with each load, without a full rebuild."""
