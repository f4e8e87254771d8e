"""Tables updated incrementally from streams and periodic batch deliveries."""
