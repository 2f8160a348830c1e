"""Link user accounts through shared session ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from daybook.graph.contraction import connected_components
from daybook.operators.joins import salted_join
from daybook.schema import SESSION_KEY
from daybook.sources.workspace import materialize


def linked_accounts(events: DataFrame) -> DataFrame:
    """Return each user's group id (the lowest user id in the group) and group size.

    A group is a connected component of users linked by shared session ids. Users are linked to the
    session's lowest user id rather than pairwise, so a session of any size adds one edge per user.
    """
    session_users = materialize(events.select(*SESSION_KEY).distinct(), "session_users")
    shared_sessions = materialize(
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("host"), count("*").alias("users"))
        .filter(col("users") > 1),
        "shared_sessions",
    )
    edges = (
        salted_join(session_users, shared_sessions, ["session_id"])
        .select("user_id", "host")
        .toDF("a", "b")
    )
    user_components = connected_components(edges).withColumnRenamed("node", "user_id")
    component_stats = user_components.groupBy("component").agg(
        F.min("user_id").alias("lowest"), count("*").alias("size")
    )
    return (
        session_users.select("user_id")
        .distinct()
        .join(
            salted_join(user_components, component_stats, ["component"]),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            coalesce("lowest", "user_id").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )
