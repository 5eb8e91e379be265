"""Transaction keys and the printed session id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY = ["sid", "userId", "gameId"]


def key_from_transaction(col: str = "TransactionKey") -> list[Column]:
    """The three key fields of a nested ``TransactionKey`` struct, as ``sid, userId, gameId``."""
    return [
        F.col(col).getField("session_id").alias("sid"),
        F.col(col).getField("userId").alias("userId"),
        F.col(col).getField("gameId").alias("gameId"),
    ]


def key_is_complete(*cols: str) -> Column:
    """True when every key column is non-null."""
    cond = F.lit(True)
    for c in cols or KEY:
        cond = cond & F.col(c).isNotNull()
    return cond


def session_id(sid: str = "sid", user: str = "userId", game: str = "gameId") -> Column:
    """``sid-userId-gameId``; a null part prints as ``null``.

    The id is not unique: hyphens inside the parts are not escaped, so two keys can
    print the same id. Never group or upsert on it.
    """
    return F.format_string("%s-%s-%s", F.col(sid), F.col(user).cast("string"), F.col(game).cast("string"))
