"""Fixity audits of replicated WARC archives with Merkle trees.

Every record of an archive file is hashed; groups of neighbouring hashes are
hashed again, in order of their offsets, up to one root per file. Two replicas
are compared from the roots down: only children of unequal nodes are looked at,
so intact files cost one comparison and a damaged record one path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.order import random_cell, random_place, running_sum
from tillroll.plans.workspace import checkpoint_root

#: A lowest node covers 2^20 bytes of a file; each level above it covers 16 times as much, up to 1 TB.
RANGE_BITS, FANOUT_BITS, LEVELS = 20, 4, 5
_CRLF = "\r\n"


def resource_record(uri: Column, record_id: Column, date: Column, content: Column, kind: str = "text/html") -> Column:
    """One WARC/1.1 resource record as bytes; a NULL URI is left out, NULL content is empty."""
    body = F.coalesce(content.cast("binary"), F.lit(b""))
    header = F.concat_ws(
        _CRLF, F.lit("WARC/1.1"), F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Target-URI: "), uri), F.concat(F.lit("WARC-Date: "), date),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), record_id, F.lit(">")),
        F.concat(F.lit("WARC-Block-Digest: sha256:"), F.sha2(body, 256)), F.lit(f"Content-Type: {kind}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")))
    return F.concat(F.concat(header, F.lit(2 * _CRLF)).cast("binary"), body, F.lit(2 * _CRLF).cast("binary"))


def _uuid(*parts: Column | str) -> Column:
    """A record id that is the same whenever the same page is archived."""
    digest = F.md5(F.concat_ws("\n", *parts))
    return F.concat_ws("-", *[F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def archive_pages(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", file_bits: int = 6) -> DataFrame:
    """Pages as WARC records laid out in files: page_id, file, offset, length and record (bytes).

    A hash deals the pages to 2^file_bits files; offsets there run from 0 without
    gaps. A NULL address is left out, a NULL page is an empty record, and
    repeated pages are archived as often as they occur.
    """
    record = resource_record(F.col("url"), _uuid(F.col("page_id").cast("string"), "url"), F.lit(date), F.col("html"))
    made = pages.select("page_id", record.alias("record"), random_place("page_id", "url", "html", seed=3).alias("_place"))
    made = made.withColumns({"file": random_cell("_place", file_bits), "length": F.octet_length("record").cast("long")})
    laid = running_sum(made, "file", random_cell("_place", 2 * file_bits), ["_place", "page_id"], F.col("length"), "offset")
    return laid.select("page_id", "file", "offset", "length", "record")


def hashed_records(archive: DataFrame) -> DataFrame:
    """page_id, file, offset, length and SHA-256 of every record, without its bytes."""
    return archive.select("page_id", "file", "offset", F.octet_length("record").cast("long").alias("length"),
                          F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"))


def tree_levels(records: DataFrame) -> list[DataFrame]:
    """Nodes of every file's tree from its records to its root: file, place and hash.

    A node hashes what lies in one offset range, in order; the ranges of each
    level are 2^FANOUT_BITS times as long as those below. A lowest range holds at
    most as many records as fit into it.
    """
    levels = [records.select("file", F.col("offset").alias("place"), "hash")]
    for bits in (RANGE_BITS, *[FANOUT_BITS] * LEVELS):
        children = F.array_sort(F.collect_list(F.struct("place", "hash")))
        joined = F.array_join(F.transform(children, lambda c: F.concat(c["place"].cast("string"), F.lit(" "), c["hash"])), "\n")
        parent = levels[-1].groupBy("file", F.shiftright("place", bits).alias("parent")).agg(F.sha2(joined.cast("binary"), 256).alias("hash"))
        levels.append(parent.withColumnRenamed("parent", "place"))
        if len(levels) == 2:
            levels[-1] = levels[-1].checkpoint()
    return levels


def _unequal(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Places whose hashes differ or that only one side has."""
    both = ours.withColumnRenamed("hash", "expected").join(theirs.withColumnRenamed("hash", "found"), ["file", "place"], "full")
    return both.filter(~F.col("expected").eqNullSafe(F.col("found")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Damaged records of a replica: page_id, file, offset, status, expected and found hash.

    Both archives have page_id, file, offset and record. Status is ``changed``,
    ``missing`` (only in the original) or ``extra`` (only in the replica); the
    page_id is the original's where there is one. Equal archives, empty ones
    included, give no rows; a NULL record counts as an empty one.
    """
    checkpoint_root(original.sparkSession)
    ours, theirs = hashed_records(original).checkpoint(), hashed_records(replica).checkpoint()
    levels = list(zip(tree_levels(ours), tree_levels(theirs), [0, RANGE_BITS, *[FANOUT_BITS] * LEVELS]))
    bad = None
    for (mine, copy, _), (_, _, bits) in zip(reversed(levels), [(None, None, 0), *reversed(levels)]):
        if bad is not None:
            parents = bad.select("file", F.col("place").alias("_parent"))
            here = F.shiftright("place", bits) == F.col("_parent")
            mine, copy = (side.join(parents, (side["file"] == parents["file"]) & here, "left_semi") for side in (mine, copy))
        bad = _unequal(mine, copy).checkpoint()
    places = bad.select("file", "place")

    def names(side: DataFrame, name: str) -> DataFrame:
        """Page ids of the damaged places only."""
        return side.select("file", F.col("offset").alias("place"), F.col("page_id").alias(name)).join(places, ["file", "place"], "left_semi")

    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return bad.join(names(ours, "page_id"), ["file", "place"], "left").join(names(theirs, "_copy"), ["file", "place"], "left").select(
        F.coalesce("page_id", "_copy").alias("page_id"), "file", F.col("place").alias("offset"), status.alias("status"),
        "expected", "found")
