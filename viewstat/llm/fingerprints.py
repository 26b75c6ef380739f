"""Document fingerprints by winnowing.

Each run of ``K`` bytes is hashed, and of every window of ``WINDOW`` hashes the
smallest is kept, the rightmost if several are equal, together with its
position. Two texts that share a run of ``K + WINDOW - 1`` bytes (100 here)
always share a hash within it, and no shared run of fewer than ``K`` bytes
counts. Texts are worked on where they lie; nothing is shuffled.

Defined results: a null or empty text has an empty fingerprint; a text of fewer
than ``K`` bytes is hashed as a whole; equal texts have equal fingerprints, and
repeated rows stay; two empty fingerprints are alike with 1, an empty and a
filled one with 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstat.llm.arrays import grouped, minimizers, stream
from viewstat.llm.tables import add_columns

K = 20
WINDOW = 81


def winnow(texts: pa.Array, k: int = K, window: int = WINDOW) -> tuple[pa.Array, pa.Array]:
    """Hashes and byte positions of each text, in the order of the text."""
    data, offsets = stream(texts)
    place, found = minimizers(data, offsets, k, window)
    ends = grouped(offsets, place)
    inside = place - np.repeat(offsets[:-1], np.diff(ends))
    ends = pa.array(ends.astype(np.int32))
    return pa.ListArray.from_arrays(ends, pa.array(found.astype(np.int64))), pa.ListArray.from_arrays(ends, pa.array(inside.astype(np.int32)))


def add_fingerprints(table: DataFrame, columns: dict[str, str], k: int = K, window: int = WINDOW, without: tuple[str, ...] = ()) -> DataFrame:
    """For each text column a struct column (hashes, positions) under the name given for it."""
    kind = "struct<hashes: array<bigint>, positions: array<int>>"

    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.StructArray.from_arrays(list(winnow(batch.column(c), k, window)), ["hashes", "positions"]) for c in columns]

    return add_columns(table, next(iter(columns)), ", ".join(f"{name} {kind}" for name in columns.values()), work, without)


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes of two fingerprints, as a share of both (0 to 1)."""
    one, other = F.array_distinct(a["hashes"]), F.array_distinct(b["hashes"])
    return F.coalesce(F.try_divide(2.0 * F.size(F.array_intersect(one, other)), F.size(one) + F.size(other)), F.lit(1.0))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint["hashes"], lambda h: F.lower(F.hex(h))), " ")


def version_report(table: DataFrame, key: str = "doc_id", text: str = "text", edited: str = "edited", following: str = "following") -> DataFrame:
    """Fingerprints of a text and its edited version, and how alike it is to that and to another text."""
    table = table.select(
        key,
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in (text, edited, following)],
        F.length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce(F.col(edited), F.lit("")), 256).alias("edited_sha256"),
    )
    found = add_fingerprints(table, {text: "own", edited: "changed", following: "other"}, without=(text, edited, following))
    own, changed, other = F.col("own"), F.col("changed"), F.col("other")
    return found.select(
        key,
        "n_chars",
        "edited_sha256",
        as_text(own).alias("fingerprint"),
        as_text(changed).alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"),
        likeness(own, other).alias("near_next"),
        own["positions"].alias("positions"),
    )
