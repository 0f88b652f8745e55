"""Reading landed message logs, JSON codecs for order messages, and sinks."""
