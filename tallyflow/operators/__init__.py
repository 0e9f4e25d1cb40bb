"""DataFrame -> DataFrame operators; the same function serves batch and streams
wherever Spark allows it."""
