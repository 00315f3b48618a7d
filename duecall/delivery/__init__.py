"""Send requests to the dialer from the executors, with retries and a durable log."""
