"""Direct-exchange routing of published messages to bound queues.

A message goes to a queue when some binding of that queue names the
message's exchange and a binding key equal to its routing key, compared
exactly. Bindings listed twice and message copies deliver once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BINDING_COLUMNS = ["queue", "exchange", "binding_key"]


def distinct_bindings(bindings: DataFrame) -> DataFrame:
    return bindings.select(*BINDING_COLUMNS).distinct()


def route(messages: DataFrame, bindings: DataFrame) -> DataFrame:
    """One row per delivery: the message's columns plus ``queue``.

    ``messages`` must hold one row per ``msg_id``. Spark broadcasts the
    bindings when they are below its size threshold, which also spreads a hot
    routing key over every task; otherwise it is a shuffle join that AQE can split.
    """
    b = distinct_bindings(bindings)
    cond = [messages["exchange"] == b["exchange"], messages["routing_key"] == b["binding_key"]]
    return messages.join(b, cond, "inner").select(b["queue"], *[messages[c] for c in messages.columns])


