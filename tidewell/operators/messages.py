"""Decoding and deduplicating bus messages.

Payloads are decoded JVM-side through the VARIANT type: ``try_parse_json`` never
fails a batch, and ``schema_of_variant`` tells a JSON integer from a string or a
decimal, which a typed ``from_json`` would silently coerce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.timefmt import parse_plain_time

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

MESSAGE_COLUMNS = ("message_id", "attr_id", "id", "user_id", "text", "posted_at", "publish_time")


def _json_type(v: Column, path: str) -> Column:
    """JSON type of the value at ``path`` ('BIGINT', 'STRING', 'VOID' for null); null when absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def decode_messages(msgs: DataFrame) -> DataFrame:
    """Adds typed fields and a ``reason`` column (null for valid rows) to raw bus messages.

    Valid: UTF-8 payload holding a JSON object with an integer ``id`` and a
    ``posted_at`` of the form 'yyyy-MM-dd HH:mm:ss' (UTC). ``text`` and ``user_id``
    are kept only with the right JSON type (string, integer), else null.
    """
    raw_text = F.col("payload").cast("string")
    staged = msgs.withColumn("_s", raw_text).withColumn("_ok_utf8", F.is_valid_utf8(F.col("_s")))
    # the parser stops after the first value; text after it breaks one of these two wrappings
    alone = (F.try_parse_json(F.concat(F.lit("["), "_s", F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), "_s", F.lit("}"))).isNotNull())
    staged = staged.withColumn("v", F.when(F.col("_ok_utf8") & alone, F.try_parse_json(F.col("_s"))))
    v = F.col("v")
    kind = F.schema_of_variant(v)
    id_type = _json_type(v, "$.id")
    user_type = _json_type(v, "$.user_id")
    text_type = _json_type(v, "$.text")
    posted_type = _json_type(v, "$.posted_at")
    posted_raw = F.when(posted_type == "STRING", F.try_variant_get(v, "$.posted_at", "string"))
    posted_at = parse_plain_time(posted_raw)
    reason = (
        F.when(~F.col("_ok_utf8"), F.lit("invalid_utf8"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~kind.startswith("OBJECT"), F.lit("not_object"))
        .when(id_type.isNull(), F.lit("missing_id"))
        .when(~id_type.isin(*_INTEGER_TYPES), F.lit("id_not_integer"))
        .when(posted_type.isNull() | (posted_type == "VOID"), F.lit("missing_posted_at"))
        .when(posted_at.isNull(), F.lit("bad_posted_at"))
    )
    return staged.select(
        "message_id",
        "attr_id",
        "payload",
        "publish_time",
        F.when(id_type.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$.id", "bigint")).alias("id"),
        F.when(user_type.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$.user_id", "bigint")).alias("user_id"),
        F.when(text_type == "STRING", F.try_variant_get(v, "$.text", "string")).alias("text"),
        posted_at.alias("posted_at"),
        reason.alias("reason"),
    )


def valid_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)


def rejected_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("message_id", "payload", "reason")


def earliest_per_post(valid: DataFrame) -> DataFrame:
    """One row per attr_id: the earliest publish_time, ties by smaller message_id.

    A plain aggregation with partial (map-side) ``min``: a redelivered id costs one
    struct per partition in the shuffle, however often it was redelivered.
    """
    rest = [c for c in MESSAGE_COLUMNS if c not in ("attr_id",)]
    best = F.min(F.struct("publish_time", "message_id", *[c for c in rest if c not in ("publish_time", "message_id")]))
    return valid.groupBy("attr_id").agg(best.alias("m")).select(
        "m.message_id", "attr_id", "m.id", "m.user_id", "m.text", "m.posted_at", "m.publish_time"
    )
