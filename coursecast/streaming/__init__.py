"""Tables updated from streams and deliveries. All late data is accepted, so state never expires."""
