"""Decoding, validation and fingerprinting of delivered JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import jsondoc

# Reasons a delivery is rejected, in the order they are checked.
EMPTY, NOT_UTF8, BAD_JSON, NOT_OBJECT = "empty", "not_utf8", "bad_json", "not_object"


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Add ``doc`` (variant), ``ok``, ``reason``, ``body`` and ``payload`` to each delivery.

    ``body`` is the document without its volatile top-level keys, as a
    variant; ``payload`` is the same as canonical JSON text (sorted keys, no
    white space).  Both are NULL for rejects.  Repeated keys keep their last
    value (see paddock.session).  Columns nobody reads are pruned, so the
    text is only written when a query asks for it.
    """
    text = F.col("content").cast("string")
    parsed = files.withColumn("_whole", jsondoc.parse_whole(text))
    valid_utf8 = F.is_valid_utf8(text)
    top = jsondoc.as_object(F.col("_whole"), "$[0]")
    reason = (F.when(F.length("content") == 0, F.lit(EMPTY))
              .when(~valid_utf8, F.lit(NOT_UTF8))
              .when(F.col("_whole").isNull(), F.lit(BAD_JSON))
              .when(top.isNull(), F.lit(NOT_OBJECT)))
    body = F.when(reason.isNull(), F.to_variant_object(jsondoc.without_keys(top, jsondoc.VOLATILE_KEYS)))
    return parsed.withColumns({"doc": F.try_variant_get("_whole", "$[0]", "variant"), "reason": reason, "ok": reason.isNull(),
                               "body": body, "payload": F.to_json(body)}).drop("_whole")


def only_good(parsed: DataFrame, columns: list) -> DataFrame:
    """The given columns of good deliveries only, selected without a Filter node.

    A Filter on a column derived from the parsed document is pushed below
    the projection that parses it, with the parse copied into its condition
    (twice, for the reason checks), and below any repartitioning: every
    document would be parsed three times by the few tasks reading the input.
    Exploding a one-element array for good rows (NULL otherwise, which gives
    no row) keeps the parse in one projection.
    """
    packed = F.when(F.col("ok"), F.array(F.struct(*columns)))
    return parsed.select(F.explode(packed).alias("_good")).select("_good.*")


def parse_documents(files: DataFrame) -> DataFrame:
    """One row per delivery: whether it is a good JSON object, why not, and its payload."""
    return parse_deliveries(files).select("delivery_id", "path", "ok", "reason", "payload")


def canonical_fingerprint(files: DataFrame) -> DataFrame:
    """SHA-256 of the canonical payload of every good document.

    Equal exactly when the documents without ``cached`` and ``timestampFlux``
    are equal JSON values: key order, layout and escapes never matter.
    """
    parsed = parse_deliveries(files)
    return only_good(parsed, ["delivery_id", "path", F.sha2(F.col("payload"), 256).alias("fingerprint")])


def raw_rows(files: DataFrame, keep_body: bool = False, visible_only: bool = False) -> DataFrame:
    """Fold every good delivery into one raw row per path, as keyed upserts would.

    json_data is the last good payload, file_hash its fingerprint,
    ingested_at and updated_at the first and last good delivery times and
    import_count the number of good deliveries (a delivery listed twice, same
    path and time, counts once).  id is a stable hash of the path.

    Every document is parsed once.  Repeated listings are dropped by a
    ranking window that prefers a good copy; the fold then uses conditional
    partial aggregates (rejects contribute NULLs, which they ignore), so a
    path delivered very often is combined map-side instead of landing whole
    in one task.  With ``keep_body`` the parsed payload is kept as a variant
    column ``body`` so that staging does not parse it again.  With
    ``visible_only`` a path counts only while its last delivery is good, as for
    a loader that sees one file per path.
    """
    parsed = parse_deliveries(files).select("delivery_id", "path", "delivered_at", "ok", "body")
    once_order = Window.partitionBy("path", "delivered_at").orderBy(F.col("ok").desc(), F.col("delivery_id").desc())
    once = parsed.withColumn("_pick", F.row_number().over(once_order)).where("_pick = 1")
    good = F.col("ok")
    folded = once.groupBy("path").agg(
        F.max_by("body", F.when(good, F.struct("delivered_at", "delivery_id"))).alias("body"),
        F.min(F.when(good, F.col("delivered_at"))).alias("ingested_at"),
        F.max(F.when(good, F.col("delivered_at"))).alias("updated_at"),
        F.count_if(good).cast("int").alias("import_count"),
        F.max_by("ok", F.struct("delivered_at", "delivery_id")).alias("last_ok"),
    ).where(F.col("last_ok") if visible_only else F.col("import_count") > 0)
    json_data = F.to_json("body")
    return folded.select(
        F.xxhash64("path").alias("id"),
        F.col("path").alias("source_file"),
        F.sha2(json_data, 256).alias("file_hash"),
        json_data.alias("json_data"), "ingested_at", "updated_at", "import_count",
        *(["body"] if keep_body else []),
    )


def load_report(files_by_table: dict[str, DataFrame]) -> DataFrame:
    """Files seen, parsed as JSON objects and failed, one row per table even when empty."""
    parts = []
    for name, files in files_by_table.items():
        parsed = parse_deliveries(files)
        counts = parsed.agg(
            F.count(F.lit(1)).alias("files_seen"),
            F.count_if(F.col("ok")).alias("rows_attempted"),
            F.count_if(~F.col("ok")).alias("failed_files"),
        )
        parts.append(counts.select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
