"""Groups of accounts that share client addresses.

Owner accounts and client addresses form a bipartite graph: a request links
its account to its client. Accounts connected through any chain of shared
clients form one group, named by its smallest account id (as text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from objlog.operators.components import connected_components
from objlog.operators.traffic import keep_nonempty, nonempty


def account_client_edges(fields: DataFrame) -> DataFrame:
    """Distinct ``(uid, client)`` links with both ends known."""
    return keep_nonempty(fields.groupBy("uid", "client").agg(nonempty("uid", "client")))


def account_groups(fields: DataFrame) -> DataFrame:
    """Per account: its group id, the group's number of accounts and of clients."""
    # accounts sort before clients, so the smallest node of a group is an account
    links = account_client_edges(fields).select(
        F.concat(F.lit("a"), "uid").alias("a"), F.concat(F.lit("c"), "client").alias("b"))
    nodes = connected_components(links)
    account = F.col("node").startswith("a")
    sizes = nodes.groupBy("label").agg(F.count_if(account).alias("group_size"), F.count_if(~account).alias("clients"))
    return (nodes.where(account).join(sizes, "label")
            .select(F.substring("node", 2, 2**31 - 1).alias("uid"), F.substring("label", 2, 2**31 - 1).alias("group_id"),
                    "group_size", "clients"))
