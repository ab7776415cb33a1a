"""Align two tokenizers' tokens of the same texts, and count which of their ids end together.

Distilling a model into one with another vocabulary needs to know which tokens correspond.
:func:`align` cuts each text into groups of tokens that spell the same bytes, and *links* the two
tokens that end a group. :func:`count_links` counts the linked id pairs by an external merge:

1. A task buffers one record per pair and document. When the buffer is full it is partitioned by
   the low bits of the B id and spilled, as sorted zstd runs, to a table in the shared folder.
2. The runs of a radix are merged through a heap, a bounded number at a time. Only their
   directories take part, so a pair that every document holds costs one entry per run.
3. Pairs are ordered by their B id, so the last merge sees each id's highest count in passing.
4. Each run is then read past its radix's totals, which streams the counts back to the documents.

Of two linked tokens, one spells a suffix of the other. The vocabularies therefore bound the number
of pairs, and with it every directory and the totals, whatever the size of the corpus.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.distributed.joins import lookup_join
from quayside.distributed.scratch import materialize
from quayside.distributed.sizing import deal_out
from quayside.llm import spill_runs
from quayside.llm.batches import (
    SLICE_ROWS,
    Texts,
    add_columns,
    lengths_to_offsets,
    find_run_boundaries,
    slice_batches,
)
from quayside.llm.bpe import ID_TYPE, Vocabulary, sanitize_utf8
from quayside.llm.pieces import PieceModel
from quayside.llm.sharing import broadcast_model
from quayside.sinks.files import group_consecutive_rows

LINK_BYTES = 2 * ID_TYPE.itemsize

# What follows an id in ``groups``: another of its side, the other side, the next group, nothing.
_DELIMITERS = (",", "|", ";", "")

# A row of the spilled table is a document with its ``place``, or else a run with its ``radix``.
_SPILL_SCHEMA = "spill long, place int, radix int, directory binary, records binary"


def align_tokens(docs: DataFrame, first: Vocabulary, second: PieceModel) -> DataFrame:
    """Encode a space and the whole ``text`` with both tokenizers, A and B, and align their tokens.

    The strings of special tokens are plain text, and invalid UTF-8 is replaced by U+FFFD first. A
    text that is null or empty, or that either tokenizer's tokens do not spell exactly, has no
    tokens. Every row is handled alone; a task needs memory in proportion to its longest text.

    Returns:
        ``docs`` with the packed ids ``ids_a`` and ``ids_b``; ``links``, the A id and the B id that
        end each group, packed likewise; and ``groups``, all ids as in ``a1,a2|b1;a3|b2,b3``.
    """
    shared = broadcast_model(
        docs.sparkSession, _Aligner.of(replace(first, added={}), second)
    )
    return add_columns(
        sanitize_utf8(docs),
        lambda batch: shared.value.columns(batch["text"]),
        "ids_a binary, ids_b binary, links binary, groups string",
    )


@dataclass(frozen=True)
class LinkCounts:
    """The stored result of :func:`count_links`."""

    _spilled: DataFrame
    _totals: DataFrame

    def pairs(self) -> DataFrame:
        """Each linked ``id_a`` and ``id_b`` with its ``count``, and whether it ``is_best``."""
        return self._totals.mapInArrow(
            _decode_totals, "id_a long, id_b long, count long, is_best boolean"
        )

    def documents(self) -> DataFrame:
        """The rows with ``n_best`` and ``count_sum`` in place of ``links``; zeros without links.

        ``count_sum`` adds up the counts of a row's links. A link is best if no pair with its B id
        has a higher count, so pairs that tie are all best.
        """
        runs = self._spilled.where("radix IS NOT NULL").drop("place", "document")
        scores = (
            lookup_join(runs, self._totals, ["radix"], "inner", ["spill"])
            .mapInArrow(
                _sum_contributions,
                "spill long, place long, n_best long, count_sum long",
            )
            .groupBy("spill", "place")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        )
        rows = self._spilled.where("place IS NOT NULL").select(
            "spill", "place", "document"
        )
        scored = col("document")
        for name in ("n_best", "count_sum"):
            scored = scored.withField(name, coalesce(name, lit(0)))
        joined = rows.join(scores.hint("merge"), ["spill", "place"], "left")
        return joined.select(scored.alias("document")).select("document.*")


def count_links(
    aligned: DataFrame,
    spill_records: int = 2**21,
    radix_bits: int = 5,
    fan_in: int = 128,
) -> LinkCounts:
    """Count the ``links`` of all rows by id pair, and give each row ``n_links``.

    Every row counts, whatever its id, and null is no links. The other columns are stored with the
    runs and passed through, so select only those that are wanted. The result does not depend on
    the arguments.

    Args:
        spill_records: How many records a task buffers before it spills them.
        radix_bits: A spill is cut into up to ``2**radix_bits`` runs.
        fan_in: About how many runs one merge reads; more runs take further passes.
    """
    if fan_in < 2:
        raise ValueError("a merge reads at least two runs")
    n_links = (coalesce(length("links"), lit(0)) / LINK_BYTES).cast("long")
    document = struct("*").withField("n_links", n_links).dropFields("links")
    rows = aligned.select(document.alias("document"), "links")
    layout = StructType.fromDDL(_SPILL_SCHEMA).add(
        "document", rows.schema[0].dataType.toNullable()
    )
    schema = to_arrow_schema(layout)
    spilled = materialize(
        rows.mapInArrow(
            lambda batches: _spill(batches, schema, spill_records, radix_bits), layout
        )
    )

    runs = spilled.where("radix IS NOT NULL").selectExpr(
        "radix", "spill AS lane", "directory"
    )
    n_lanes = spilled.where("place = 0").count()
    while n_lanes > fan_in:
        n_lanes = -(-n_lanes // fan_in)
        runs = _merge_pass(runs, n_lanes, spill_runs.merge_directories)
    totals = _merge_pass(runs, 1, spill_runs.final_totals)
    return LinkCounts(
        spilled, materialize(totals.selectExpr("radix", "directory AS totals"))
    )


@dataclass(frozen=True)
class _Aligner:
    """Both tokenizers, and the ``labels`` of all ids: each in decimal with each of the endings."""

    sides: tuple[Vocabulary, PieceModel]
    labels: pa.Array

    @classmethod
    def of(cls, *sides: Vocabulary | PieceModel) -> "_Aligner":
        n_ids = max(len(side.tokens) for side in sides)
        labels = [f"{n}{ending}" for n in range(n_ids) for ending in _DELIMITERS]
        return cls(sides, pa.array(labels, pa.large_binary()))

    def columns(self, texts: pa.Array) -> list[pa.Array]:
        spaced = pc.binary_replace_slice(
            texts.cast(pa.large_binary()).fill_null(b""), 0, 0, " "
        )
        usable = pc.binary_length(spaced).to_numpy() > 1
        encoded = [side.encode(Texts.of(spaced)) for side in self.sides]
        sizes = []
        for side, packed in zip(self.sides, encoded):
            tokens = Texts.of(side.tokens.take(packed.data.view(ID_TYPE)))
            spelled = Texts(
                tokens.data, tokens.offsets[packed.offsets // ID_TYPE.itemsize]
            )
            usable &= pc.equal(spelled.to_arrow(), spaced).to_numpy(
                zero_copy_only=False
            )
            sizes.append(tokens.lengths)
        if not usable.all():
            kept = [
                np.repeat(usable, packed.lengths // ID_TYPE.itemsize)
                for packed in encoded
            ]
            sizes = [lengths[keep] for lengths, keep in zip(sizes, kept)]
            encoded = [
                Texts.of(pc.if_else(usable, ids.to_arrow(), None)) for ids in encoded
            ]
        return [
            column.to_arrow() for column in (*encoded, *self._groups(encoded, sizes))
        ]

    def _groups(
        self, encoded: list[Texts], sizes: list[np.ndarray]
    ) -> tuple[Texts, Texts]:
        """Each text's links and listed groups, from both sides' ids and their sizes in bytes."""
        ids_a, ids_b = (packed.data.view(ID_TYPE) for packed in encoded)
        firsts_a, firsts_b = (packed.offsets // ID_TYPE.itemsize for packed in encoded)
        ends = [np.cumsum(lengths) for lengths in sizes]
        n_ending = np.zeros(sizes[0].sum() + 1, np.uint8)
        for positions in ends:
            n_ending[positions] += 1
        last_a, last_b = (
            np.flatnonzero(n_ending[positions] == 2) for positions in ends
        )
        links = np.column_stack([ids_a[last_a], ids_b[last_b]]).ravel().view(np.uint8)

        stretches = np.diff(
            np.column_stack([last_a, last_b]), axis=0, prepend=-1
        ).ravel()
        is_a = np.repeat(np.tile([True, False], len(last_a)), stretches)
        labels = np.empty(len(is_a), ID_TYPE)
        labels[is_a], labels[~is_a] = ids_a, ids_b
        labels *= len(_DELIMITERS)
        closing = lengths_to_offsets(stretches)[1:] - 1
        firsts = firsts_a + firsts_b
        labels[closing[0::2]] += _DELIMITERS.index("|")
        labels[closing[1::2]] += _DELIMITERS.index(";")
        labels[firsts[firsts > 0] - 1] |= _DELIMITERS.index("")
        listed = Texts.of(self.labels.take(labels))
        return (
            Texts(links, np.searchsorted(last_a, firsts_a) * LINK_BYTES),
            Texts(listed.data, listed.offsets[firsts]),
        )


def _spill(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    spill_records: int,
    radix_bits: int,
) -> Iterator[pa.RecordBatch]:
    """Pass the documents on with their places, and after each buffer of records its runs."""

    def rows(n_rows: int, **given) -> pa.RecordBatch:
        columns = [
            given.get(field.name, pa.nulls(n_rows, field.type)) for field in schema
        ]
        return pa.record_batch(columns, schema.names).cast(schema)

    pending = slice_batches(batches, "links")
    for spill in count(TaskContext.get().partitionId() << 32):
        buffered, n_records, n_documents = [], 0, 0
        for batch in pending:
            places = np.arange(n_documents, n_documents + len(batch))
            named = np.full(len(batch), spill)
            yield rows(
                len(batch), spill=named, place=places, document=batch["document"]
            )
            buffered.append(_build_link_records(Texts.of(batch["links"]), places))
            n_records = n_records + len(buffered[-1][0])
            n_documents = n_documents + len(batch)
            if (
                n_records >= spill_records
                or n_documents + SLICE_ROWS > spill_runs.MAX_DOCUMENTS
            ):
                break
        if not buffered:
            return
        runs = spill_runs.partition(*map(np.concatenate, zip(*buffered)), radix_bits)
        buffered.clear()
        for radix, directory, records in runs:
            yield rows(
                1,
                spill=[spill],
                radix=[radix],
                directory=[directory],
                records=[records],
            )


def _build_link_records(
    links: Texts, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The pair and the record of each document's distinct links."""
    pairs = links.data.view("<i8").copy()
    offsets = (links.offsets // LINK_BYTES).tolist()
    for start, end in zip(offsets, offsets[1:]):
        pairs[start:end].sort()
    documents = np.repeat(places, np.diff(offsets))
    edges = find_run_boundaries(documents, pairs)
    records = np.rec.fromarrays(
        [documents[edges[:-1]], np.diff(edges)], spill_runs.RECORD_DTYPE
    )
    return pairs[edges[:-1]], records


def _merge_pass(
    runs: DataFrame, n_lanes: int, merge: Callable[[Iterable[bytes]], bytes]
) -> DataFrame:
    """Deal each radix's directories into lanes, and merge those of a lane into one."""

    def merge_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for radix, lanes in group_consecutive_rows(batches, "radix"):
            for lane, parts in group_consecutive_rows(lanes, "lane"):
                merged = merge(
                    frame for part in parts for frame in part["directory"].to_pylist()
                )
                yield pa.record_batch(
                    {"radix": [radix], "lane": [lane], "directory": [merged]}
                )

    dealt = runs.withColumn("lane", pmod(xxhash64("lane"), n_lanes))
    ordered = deal_out(dealt, "radix", "lane").sortWithinPartitions("radix", "lane")
    return ordered.mapInArrow(merge_lanes, "radix long, lane long, directory binary")


def _sum_contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up, per document, the runs of a spill that arrive one after the other."""
    for spill, parts in group_consecutive_rows(batches, "spill"):
        sums = np.zeros((2, spill_runs.MAX_DOCUMENTS), np.int64)
        for part in parts:
            for frames in zip(part["totals"], part["directory"], part["records"]):
                spill_runs.add_contributions(sums, *(frame.as_py() for frame in frames))
        places = np.flatnonzero(sums[1])
        columns = [np.full(len(places), spill), places, *sums[:, places]]
        yield pa.record_batch(columns, ["spill", "place", "n_best", "count_sum"])


def _decode_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for frame in (frame for batch in batches for frame in batch["totals"]):
        totals = spill_runs.expand(frame.as_py(), spill_runs.TOTAL_DTYPE)
        id_b, id_a = np.divmod(totals["pair"], 1 << spill_runs.TOKEN_ID_BITS)
        columns = [id_a, id_b, totals["links"].copy(), totals["is_best"].copy()]
        yield pa.record_batch(columns, ["id_a", "id_b", "count", "is_best"])
